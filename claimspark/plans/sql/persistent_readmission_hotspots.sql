WITH years AS (
  SELECT provider_id, discharge_year,
         sum(total_discharges) AS stays, sum(readmitted_30day) AS readmitted
  FROM claims JOIN providers USING (provider_id)
  WHERE total_discharges > 0 AND readmitted_30day BETWEEN 0 AND total_discharges
    AND discharge_year IS NOT NULL
  GROUP BY ALL
), high_years AS (
  FROM years
  WINDOW everyone AS (PARTITION BY discharge_year)
  QUALIFY readmitted * sum(stays) OVER everyone > stays * sum(readmitted) OVER everyone
), runs AS (
  SELECT *,
         discharge_year - row_number() OVER (PARTITION BY provider_id ORDER BY discharge_year)
           AS run
  FROM high_years
)
SELECT provider_id,
       min(discharge_year) AS first_year,
       max(discharge_year) AS last_year,
       sum(stays)::BIGINT AS total_patients,
       round(10000 * sum(readmitted) / total_patients) / 100 AS readmit_rate_pct
FROM runs
GROUP BY provider_id, run
HAVING count(*) >= 3
