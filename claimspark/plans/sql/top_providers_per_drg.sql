WITH means AS (
  SELECT drg_code, provider_id, provider_name, state,
         count(*) AS claim_count,
         round(avg(round(avg_covered_charges * 100))) / 100 AS avg_billed
  FROM claims JOIN providers USING (provider_id)
  WHERE drg_code IS NOT NULL AND avg_covered_charges IS NOT NULL
  GROUP BY ALL
)
SELECT drg_code,
       row_number() OVER (PARTITION BY drg_code ORDER BY avg_billed DESC, provider_id) AS place,
       * EXCLUDE (drg_code)
FROM means
QUALIFY place <= 10
