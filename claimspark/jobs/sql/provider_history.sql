WITH versions AS (
  SELECT *, NULL::TIMESTAMP AS valid_from FROM providers
  UNION ALL
  SELECT * EXCLUDE (change_id, changed_at), changed_at
  FROM provider_feed
  WHERE provider_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider_id, changed_at ORDER BY change_id DESC) = 1
), real_changes AS (
  FROM versions
  QUALIFY (provider_name, state, provider_type, bed_count) IS DISTINCT FROM
          lag((provider_name, state, provider_type, bed_count))
            OVER (PARTITION BY provider_id ORDER BY valid_from NULLS FIRST)
)
SELECT * EXCLUDE (valid_from),
       row_number() OVER in_time AS version_no,
       valid_from,
       lead(valid_from) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current
FROM real_changes
WINDOW in_time AS (PARTITION BY provider_id ORDER BY valid_from NULLS FIRST)
