SELECT provider_id, drg_code,
       count(*) AS approx_claims,
       (sum(count(*)) OVER ())::BIGINT AS total_claims
FROM claims
WHERE provider_id IS NOT NULL AND drg_code IS NOT NULL
GROUP BY provider_id, drg_code
QUALIFY 1000 * approx_claims >= total_claims
