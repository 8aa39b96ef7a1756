WITH bills AS (
  SELECT drg_code,
         round(avg_covered_charges * 100) AS cents,
         provider_type IS NOT DISTINCT FROM 'Teaching Hospital' AS teaches
  FROM claims JOIN providers USING (provider_id)
)
SELECT drg_code, diagnosis_category,
       count(cents) FILTER (teaches) AS teaching_claims,
       count(cents) FILTER (NOT teaches) AS other_claims,
       round(avg(cents) FILTER (teaches)) / 100 AS teaching_avg_billed,
       round(avg(cents) FILTER (NOT teaches)) / 100 AS other_avg_billed,
       round(100 * avg(cents) FILTER (teaches) / nullif(avg(cents) FILTER (NOT teaches), 0)) / 100
         AS uplift
FROM drg_catalog LEFT JOIN bills USING (drg_code)
GROUP BY drg_code, diagnosis_category
