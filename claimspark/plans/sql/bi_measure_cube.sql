SELECT grouping(state, provider_type, diagnosis_category, patient_age_group, discharge_year)::BIGINT
         AS rolled_up,
       state, provider_type, diagnosis_category, patient_age_group, discharge_year,
       count(*) AS total_claims,
       count(DISTINCT provider_id) AS num_providers,
       sum(total_discharges)::BIGINT AS total_patients,
       round(avg(round(avg_covered_charges * 100))) / 100 AS avg_billed,
       round(sum((avg_total_payments * 100)::BIGINT * total_discharges) / 1000000) / 100
         AS total_payments_M,
       round(10000 * sum(readmitted_30day) / nullif(total_patients, 0)) / 100 AS readmit_rate_pct
FROM claims JOIN providers USING (provider_id)
GROUP BY CUBE (state, provider_type, diagnosis_category, patient_age_group, discharge_year)
HAVING total_claims > 0
