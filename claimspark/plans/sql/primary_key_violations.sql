SELECT table_name, key_value, count(*) AS row_count
FROM (
  SELECT 'claim_feed' AS table_name, claim_id AS key_value FROM claim_feed
  UNION ALL
  SELECT 'provider_feed', provider_id FROM provider_feed
)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR row_count > 1
