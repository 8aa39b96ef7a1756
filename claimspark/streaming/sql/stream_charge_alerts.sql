WITH baselines AS (
  SELECT drg_code, round(avg(round(avg_covered_charges * 100))) AS cents
  FROM claims
  WHERE avg_covered_charges > 0
  GROUP BY drg_code
)
SELECT DISTINCT message_id, claim_id, provider_id, drg_code, avg_covered_charges,
       cents / 100 AS baseline
FROM claim_feed JOIN baselines USING (drg_code)
WHERE NOT is_void AND round(avg_covered_charges * 100) > 3 * cents
