WITH links AS (
  SELECT discharge_year,
         CASE WHEN provider_id IS NULL THEN 'no_provider'
              WHEN provider_id IN (SELECT provider_id FROM providers) THEN 'matched'
              ELSE 'unknown_provider' END AS link,
         count(*) AS claim_count,
         sum(total_discharges)::BIGINT AS total_patients,
         sum((avg_total_payments * 100)::BIGINT * total_discharges) / 100 AS total_payments
  FROM claims
  GROUP BY 1, 2
)
SELECT *,
       round(10000 * total_patients
             / nullif(sum(total_patients) OVER (PARTITION BY discharge_year), 0)) / 100
         AS patient_share_pct
FROM links
