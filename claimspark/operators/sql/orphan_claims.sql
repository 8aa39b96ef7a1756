SELECT * FROM claims ANTI JOIN providers USING (provider_id) WHERE provider_id IS NOT NULL
