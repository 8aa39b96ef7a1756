SELECT state,
       count(DISTINCT claim_id) AS total_claims,
       sum(total_discharges)::BIGINT AS total_patients,
       sum(readmitted_30day)::BIGINT AS total_readmissions,
       round(10000 * total_readmissions / nullif(total_patients, 0)) / 100 AS readmission_rate_pct,
       round(avg(round(avg_total_payments * 100))) / 100 AS avg_payment
FROM claims JOIN providers USING (provider_id)
GROUP BY state
ORDER BY readmission_rate_pct DESC NULLS LAST, state NULLS FIRST
