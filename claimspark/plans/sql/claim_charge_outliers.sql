WITH bills AS (
  SELECT claim_id, provider_id, drg_code, discharge_year, avg_covered_charges,
         round(avg_covered_charges * 100) AS cents
  FROM claims
), quartiles AS (
  SELECT drg_code, discharge_year,
         quantile_cont(cents, 0.25) AS low, quantile_cont(cents, 0.75) AS high
  FROM bills
  GROUP BY ALL
)
SELECT bills.* EXCLUDE (cents), low / 100 AS q1, high / 100 AS q3,
       CASE WHEN cents > high + 1.5 * (high - low) THEN 'high'
            WHEN cents < low - 1.5 * (high - low) THEN 'low' END AS side
FROM bills JOIN quartiles USING (drg_code, discharge_year)
WHERE side IS NOT NULL
