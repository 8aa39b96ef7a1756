SELECT min(claim_id) AS first_claim_id,
       max(claim_id) AS last_claim_id,
       provider_id, drg_code, discharge_year,
       count(*) AS copies,
       (copies - 1) * round(avg_total_payments * 100) * total_discharges / 100 AS excess_payments
FROM claims
GROUP BY provider_id, drg_code, drg_description, diagnosis_category, total_discharges,
         avg_covered_charges, avg_total_payments, avg_medicare_payment, readmitted_30day,
         patient_age_group, discharge_year
HAVING copies > 1
