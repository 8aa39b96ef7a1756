WITH records AS (
  SELECT line_id,
         [nullif(if(f LIKE ',"%', replace(f[3:-2], '""', '"'), f[2:]), '')
          FOR f IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",]*)')] AS fields
  FROM provider_csv
  WHERE regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*)){5}')
)
SELECT fields[1] AS provider_id,
       fields[2] AS provider_name,
       fields[3] AS state,
       fields[4] AS provider_type,
       try_cast(fields[5] AS BIGINT) AS bed_count
FROM records
WHERE fields[1] IS NOT NULL AND (fields[5] IS NULL OR regexp_full_match(fields[5], '-?[0-9]{1,18}'))
QUALIFY line_id = min(line_id) OVER (PARTITION BY fields[1])
