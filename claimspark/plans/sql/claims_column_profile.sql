-- One added row of nulls keeps every column in the profile of an empty table.
WITH padded AS (
  FROM claims UNION ALL BY NAME SELECT NULL AS claim_id
), texts AS (
  FROM padded UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    claim_id, provider_id, drg_code, drg_description, diagnosis_category, patient_age_group))
), numbers AS (
  FROM padded UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    total_discharges, avg_covered_charges, avg_total_payments, avg_medicare_payment,
    readmitted_30day, discharge_year))
)
SELECT column_name,
       count(*) - 1 - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       count(*) FILTER (value = '') AS empty_count,
       max(length(value)) AS max_length,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value
FROM texts
GROUP BY column_name
UNION ALL
SELECT column_name, count(*) - 1 - count(value), count(DISTINCT value), NULL, NULL,
       min(value), max(value)
FROM numbers
GROUP BY column_name
