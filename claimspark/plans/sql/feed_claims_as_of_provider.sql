WITH versions AS (
  SELECT provider_id, changed_at, state, provider_type, bed_count, 'feed' AS source
  FROM provider_feed
  QUALIFY row_number() OVER (PARTITION BY provider_id, changed_at ORDER BY change_id DESC) = 1
  UNION ALL
  SELECT provider_id, TIMESTAMP '0001-01-01', state, provider_type, bed_count, 'stored'
  FROM providers
), messages AS (
  SELECT DISTINCT message_id, claim_id, provider_id, submitted_at FROM claim_feed WHERE NOT is_void
)
SELECT m.*, state, provider_type, bed_count, coalesce(source, 'unknown') AS source
FROM messages AS m
ASOF LEFT JOIN versions AS v ON m.provider_id = v.provider_id AND m.submitted_at >= v.changed_at
