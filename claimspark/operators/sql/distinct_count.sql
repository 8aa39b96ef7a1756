SELECT drg_code, count(DISTINCT provider_id) AS num_providers FROM claims GROUP BY drg_code
