WITH split AS (
  SELECT *,
         if(regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+'),
            [nullif(if(f LIKE ',"%', replace(f[3:-2], '""', '"'), f[2:]), '')
             FOR f IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",]*)')], []) AS fields
  FROM (SELECT 'claims' AS source, * FROM claim_csv
        UNION ALL SELECT 'providers', * FROM provider_csv)
), known AS (
  SELECT 'id' AS kind, provider_id AS spelling FROM providers
  UNION SELECT 'code', drg_code FROM drg_catalog
  UNION SELECT 'id', fields[1] FROM split
        WHERE source = 'providers' AND len(fields) = 5 AND fields[1] IS NOT NULL
          AND (fields[5] IS NULL OR regexp_full_match(fields[5], '-?[0-9]{1,18}'))
), spellings AS (
  SELECT *, regexp_replace(upper(translate(spelling, ' ' || chr(9) || chr(160), '')),
                           '^(\D*)0+(\d)', '\1\2') AS bare
  FROM (SELECT *, true AS is_known FROM known
        UNION SELECT 'id', fields[2], false FROM split
        UNION SELECT 'code', fields[3], false FROM split)
), recognised AS (
  SELECT seen.kind, seen.spelling
  FROM spellings AS seen JOIN spellings AS listed USING (kind, bare)
  WHERE listed.is_known AND NOT seen.is_known
  GROUP BY ALL
  HAVING count(*) = 1 OR bool_or(seen.spelling = listed.spelling)
), checked AS (
  SELECT *,
         try_cast(fields[6] AS BIGINT) AS stays,
         [try_cast(f AS DOUBLE) FOR f IN fields[7:9]] AS amounts,
         CASE
           WHEN line IN ('', 'claim_id,provider_id,drg_code,drg_description,diagnosis_category,'
                || 'total_discharges,avg_covered_charges,avg_total_payments,avg_medicare_payment,'
                || 'readmitted_30day,patient_age_group,discharge_year') THEN 'skipped'
           WHEN len(fields) <> 12
             OR list_bool_or([NOT regexp_full_match(f, '-?[0-9]{1,18}')
                              FOR f IN [fields[6], fields[10], fields[12]]])
             OR list_bool_or([NOT regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                              OR isfinite(try_cast(f AS DOUBLE)) IS NOT TRUE
                              FOR f IN fields[7:9] IF f IS NOT NULL]) THEN 'malformed'
           WHEN fields[1] IS NULL THEN 'no_key'
           WHEN list_count(fields[1:3] || fields[6:12]) < 10
             OR list_count(fields[4:5]) < 2
                AND fields[3] NOT IN (SELECT spelling FROM recognised WHERE kind = 'code')
             OR stays <= 0 OR try_cast(fields[10] AS BIGINT) NOT BETWEEN 0 AND stays
             OR list_min(amounts) < 0 OR amounts[3] > amounts[2] THEN 'unsound'
         END AS fault
  FROM split
  WHERE source = 'claims'
), judged AS (
  SELECT file_name, if(fault IN ('skipped', 'malformed'), NULL, stays) AS patients,
         CASE WHEN fault IS NOT NULL THEN fault
              WHEN fields[1] IN (SELECT claim_id FROM claims)
                OR line_id > min(line_id) OVER (PARTITION BY fields[1], fault) THEN 'repeated_key'
              WHEN fields[2] IN (SELECT spelling FROM recognised WHERE kind = 'id') THEN 'loaded'
              ELSE 'loaded_orphan' END AS outcome
  FROM checked
)
SELECT file_name, outcome, count(*) AS line_count, sum(patients)::BIGINT AS total_patients
FROM judged
GROUP BY file_name, outcome
