SELECT provider_id, drg_code, patient_age_group, discharge_year,
       count(*) AS claim_count,
       sum(c.total_discharges)::BIGINT AS total_discharges,
       sum(readmitted_30day)::BIGINT AS readmitted_30day,
       round(weighted_avg(round(avg_covered_charges * 100), c.total_discharges)) / 100
         AS avg_covered_charges,
       round(weighted_avg(round(avg_total_payments * 100), c.total_discharges)) / 100
         AS avg_total_payments,
       round(weighted_avg(round(avg_medicare_payment * 100), c.total_discharges)) / 100
         AS avg_medicare_payment
FROM claims AS c
WHERE c.total_discharges > 0
GROUP BY provider_id, drg_code, patient_age_group, discharge_year
