SELECT provider_id, provider_name || ' (' || state || ', ' || bed_count || ' beds)' AS label
FROM providers
