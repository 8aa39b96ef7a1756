SELECT nullif(claim_id, '') AS claim_id,
       nullif(drg_code, '') AS drg_code,
       nullif(drg_description, '') AS drg_description,
       nullif(diagnosis_category, '') AS diagnosis_category,
       total_discharges, avg_covered_charges, avg_total_payments, avg_medicare_payment,
       round(100 * (avg_covered_charges - avg_medicare_payment)) / 100 AS cost_gap,
       round(10000 * readmitted_30day / nullif(total_discharges, 0)) / 100 AS readmission_rate_pct,
       readmitted_30day,
       nullif(patient_age_group, '') AS patient_age_group,
       discharge_year,
       nullif(provider_id, '') AS provider_id,
       nullif(provider_name, '') AS provider_name,
       nullif(state, '') AS state,
       nullif(provider_type, '') AS provider_type,
       bed_count
FROM claims JOIN providers USING (provider_id)
