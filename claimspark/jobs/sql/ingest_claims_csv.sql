WITH records AS (
  SELECT [nullif(if(f LIKE ',"%', replace(f[3:-2], '""', '"'), f[2:]), '')
          FOR f IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",]*)')] AS fields
  FROM claim_csv
  WHERE regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*)){12}')
)
SELECT fields[1] AS claim_id,
       fields[2] AS provider_id,
       fields[3] AS drg_code,
       fields[4] AS drg_description,
       fields[5] AS diagnosis_category,
       try_cast(fields[6] AS BIGINT) AS total_discharges,
       try_cast(fields[7] AS DOUBLE) AS avg_covered_charges,
       try_cast(fields[8] AS DOUBLE) AS avg_total_payments,
       try_cast(fields[9] AS DOUBLE) AS avg_medicare_payment,
       try_cast(fields[10] AS BIGINT) AS readmitted_30day,
       fields[11] AS patient_age_group,
       try_cast(fields[12] AS BIGINT) AS discharge_year
FROM records
WHERE list_bool_and([f IS NULL OR regexp_full_match(f, '-?[0-9]{1,18}')
                     FOR f IN [fields[6], fields[10], fields[12]]])
  AND list_bool_and([f IS NULL OR (regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                                   AND isfinite(try_cast(f AS DOUBLE)) IS TRUE)
                     FOR f IN fields[7:9]])
