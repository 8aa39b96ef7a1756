SELECT provider_id, * EXCLUDE (provider_id) FROM claims JOIN providers USING (provider_id)
