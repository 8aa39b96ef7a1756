SELECT provider_id, provider_name, state, provider_type,
       count(DISTINCT claim_id) AS total_claims,
       sum(total_discharges)::BIGINT AS total_patients,
       round(avg(round(avg_covered_charges * 100))) / 100 AS avg_billed,
       round(10000 * sum(readmitted_30day) / nullif(total_patients, 0)) / 100 AS readmit_rate_pct
FROM claims JOIN providers USING (provider_id)
GROUP BY provider_id, provider_name, state, provider_type
ORDER BY avg_billed DESC NULLS LAST, provider_id
LIMIT 10
