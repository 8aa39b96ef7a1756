SELECT DISTINCT message_id, submitted_at,
       claim_id, drg_code, drg_description, diagnosis_category, total_discharges,
       avg_covered_charges, avg_total_payments, avg_medicare_payment,
       round(100 * (avg_covered_charges - avg_medicare_payment)) / 100 AS cost_gap,
       round(10000 * readmitted_30day / nullif(total_discharges, 0)) / 100 AS readmission_rate_pct,
       readmitted_30day, patient_age_group, discharge_year, providers.*
FROM claim_feed JOIN providers USING (provider_id)
WHERE NOT is_void AND claim_id IS NOT NULL
