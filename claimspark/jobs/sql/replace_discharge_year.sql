WITH latest AS (
  FROM claim_feed
  WHERE claim_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY submitted_at DESC, message_id DESC) = 1
), other_years AS (
  FROM claims WHERE discharge_year IS DISTINCT FROM 2024
), restated AS (
  FROM other_years
  UNION ALL BY NAME
  FROM latest ANTI JOIN other_years USING (claim_id) WHERE NOT is_void AND discharge_year = 2024
)
SELECT discharge_year,
       count(*) AS claim_count,
       sum(total_discharges)::BIGINT AS total_patients,
       sum((avg_total_payments * 100)::BIGINT * total_discharges) / 100 AS total_payments
FROM restated
GROUP BY discharge_year
