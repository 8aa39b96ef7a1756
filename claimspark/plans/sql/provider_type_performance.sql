SELECT provider_type,
       count(DISTINCT provider_id) AS num_providers,
       sum(total_discharges)::BIGINT AS total_patients,
       round(avg(round(avg_covered_charges * 100))) / 100 AS avg_charges,
       round(avg(round(avg_medicare_payment * 100))) / 100 AS avg_medicare,
       round(10000 * sum(readmitted_30day) / nullif(total_patients, 0)) / 100 AS readmit_rate_pct
FROM claims JOIN providers USING (provider_id)
GROUP BY provider_type
ORDER BY avg_charges DESC NULLS LAST, provider_type NULLS FIRST
