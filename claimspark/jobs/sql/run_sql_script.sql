WITH matched AS (
  SELECT claims.*, state, provider_type FROM claims JOIN providers USING (provider_id)
), keyed AS (
  SELECT 1 AS statement_no, state AS group_key, * FROM matched
  UNION ALL BY NAME SELECT 2 AS statement_no, diagnosis_category AS group_key, * FROM claims
  UNION ALL BY NAME SELECT 3 AS statement_no, provider_type AS group_key, * FROM matched
  UNION ALL BY NAME SELECT 4 AS statement_no, patient_age_group AS group_key, * FROM claims
  UNION ALL BY NAME SELECT 5 AS statement_no, discharge_year::VARCHAR AS group_key, * FROM claims
  UNION ALL BY NAME SELECT 6 AS statement_no, provider_id AS group_key, * FROM matched
), results AS (
  SELECT statement_no, group_key,
         sum(total_discharges)::BIGINT AS total_patients,
         round(10000 * sum(readmitted_30day) / nullif(total_patients, 0)) / 100 AS rate_pct,
         CASE WHEN statement_no IN (1, 4) THEN -rate_pct
              WHEN statement_no = 5 THEN coalesce(min(discharge_year), '-inf'::DOUBLE)
              ELSE -round(avg(round(avg_covered_charges * 100))) END AS sort_key
  FROM keyed
  GROUP BY statement_no, group_key
)
SELECT statement_no::BIGINT AS statement_no,
       row_number() OVER (
         PARTITION BY statement_no ORDER BY sort_key NULLS LAST, group_key NULLS FIRST) AS row_no,
       group_key, total_patients, rate_pct
FROM results
QUALIFY statement_no < 6 OR row_no <= 10
