WITH cells AS (
  SELECT state, drg_code,
         sum(total_discharges)::BIGINT AS stays,
         round(weighted_avg(round(avg_covered_charges * 100), total_discharges)) / 100 AS billed,
         round(weighted_avg(round(avg_total_payments * 100), total_discharges)) / 100 AS paid
  FROM claims JOIN providers USING (provider_id)
  WHERE total_discharges > 0
  GROUP BY state, drg_code
), marked AS (
  SELECT *,
         CASE WHEN stays < 11 THEN 'small'
              WHEN row_number() OVER by_size = 2 AND lag(stays) OVER by_size < 11 THEN 'complement'
         END AS suppression
  FROM cells
  WINDOW by_size AS (PARTITION BY state ORDER BY stays, drg_code NULLS FIRST)
)
SELECT state, drg_code,
       if(suppression IS NULL, stays, NULL) AS total_patients,
       if(suppression IS NULL, billed, NULL) AS avg_billed,
       if(suppression IS NULL, paid, NULL) AS avg_payment,
       suppression
FROM marked
