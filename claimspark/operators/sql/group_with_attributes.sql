SELECT drg_catalog.*,
       count(*) AS total_claims,
       round(avg(round(avg_covered_charges * 100))) / 100 AS avg_billed
FROM drg_catalog JOIN claims USING (drg_code)
GROUP BY ALL
