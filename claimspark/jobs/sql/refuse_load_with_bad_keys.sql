WITH offered AS (
  SELECT 'claims' AS table_name, claim_id AS id, count(*) AS copies
  FROM claim_feed WHERE NOT is_void GROUP BY claim_id
  UNION ALL
  SELECT 'providers', provider_id, count(*) FROM provider_feed GROUP BY provider_id
), earlier AS (
  SELECT 'claims' AS table_name, count(*) AS earlier_rows FROM claims
  UNION ALL
  SELECT 'providers', count(*) FROM providers
)
SELECT table_name,
       coalesce(sum(copies), 0)::BIGINT AS offered_rows,
       coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS null_key_rows,
       count(id) FILTER (copies > 1) AS repeated_keys,
       if(is_refused, 'refused', 'loaded') AS status,
       if(is_refused, earlier_rows, offered_rows) AS stored_rows
FROM (SELECT *, EXISTS (FROM offered WHERE id IS NULL OR copies > 1) AS is_refused FROM earlier)
LEFT JOIN offered USING (table_name)
GROUP BY table_name, earlier_rows, is_refused
