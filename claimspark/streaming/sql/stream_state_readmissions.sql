WITH latest AS (
  FROM claim_feed
  WHERE claim_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY submitted_at DESC, message_id DESC) = 1
)
SELECT state,
       count(*) AS total_claims,
       sum(total_discharges)::BIGINT AS total_patients,
       sum(readmitted_30day)::BIGINT AS total_readmissions,
       round(10000 * total_readmissions / nullif(total_patients, 0)) / 100 AS readmission_rate_pct,
       round(avg(round(avg_total_payments * 100))) / 100 AS avg_payment
FROM latest JOIN providers USING (provider_id)
WHERE NOT is_void
GROUP BY state
