-- In kinds, t stands for a text column, i for an integer and r for a real.
WITH delivered AS (
  SELECT 'claim_csv' AS source, *, 'tttttirrriti' AS kinds,
         ['claim_id', 'provider_id', 'drg_code', 'drg_description', 'diagnosis_category',
          'total_discharges', 'avg_covered_charges', 'avg_total_payments', 'avg_medicare_payment',
          'readmitted_30day', 'patient_age_group', 'discharge_year'] AS names
  FROM claim_csv
  UNION ALL
  SELECT 'provider_csv', *, 'tttti',
         ['provider_id', 'provider_name', 'state', 'provider_type', 'bed_count']
  FROM provider_csv
), records AS (
  SELECT *,
         [if(f LIKE ',"%', f[3:-2], f[2:])
          FOR f IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",]*)')] AS fields
  FROM delivered
  WHERE line NOT IN ('', array_to_string(names, ','))
), checked AS (
  SELECT *,
         [names[n] FOR n IN range(1, len(names) + 1) IF fields[n] <> '' AND CASE kinds[n]
            WHEN 'i' THEN NOT regexp_full_match(fields[n], '-?[0-9]{1,18}')
            WHEN 'r' THEN NOT regexp_full_match(fields[n], '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                          OR isfinite(try_cast(fields[n] AS DOUBLE)) IS NOT TRUE
          END] AS bad_numbers
  FROM records
)
SELECT source, line_id, file_name,
       CASE WHEN NOT regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN 'quoting'
            WHEN len(fields) <> len(names) THEN 'field_count'
            WHEN len(bad_numbers) > 0 THEN 'number' END AS reason,
       if(reason = 'number', bad_numbers[1], NULL) AS bad_column
FROM checked
WHERE reason IS NOT NULL
