SELECT patient_age_group,
       sum(total_discharges)::BIGINT AS total_patients,
       sum(readmitted_30day)::BIGINT AS readmissions,
       round(10000 * readmissions / nullif(total_patients, 0)) / 100 AS readmit_rate_pct,
       round(avg(round(avg_total_payments * 100))) / 100 AS avg_payment
FROM claims
GROUP BY patient_age_group
ORDER BY readmit_rate_pct DESC NULLS LAST, patient_age_group NULLS FIRST
