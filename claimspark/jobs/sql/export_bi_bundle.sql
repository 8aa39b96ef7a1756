WITH matched AS (FROM claims JOIN providers USING (provider_id))
SELECT 'Claims_Flat' AS sheet_name, 1::BIGINT AS sheet_no, count(*) AS row_count,
       'claim_id,drg_code,drg_description,diagnosis_category,total_discharges,'
       || 'avg_covered_charges,avg_total_payments,avg_medicare_payment,cost_gap,'
       || 'readmission_rate_pct,readmitted_30day,patient_age_group,discharge_year,'
       || 'provider_id,provider_name,state,provider_type,bed_count' AS column_names,
       sum(total_discharges)::BIGINT AS total_patients
FROM matched
UNION ALL
SELECT 'By_State', 2, count(DISTINCT [state]),
       'state,total_claims,total_patients,total_readmissions,readmission_rate_pct,'
       || 'avg_billed,avg_medicare_paid,avg_total_payment',
       sum(total_discharges)::BIGINT
FROM matched
UNION ALL
SELECT 'By_Diagnosis', 3, count(DISTINCT [diagnosis_category]),
       'diagnosis_category,total_patients,avg_billed,avg_medicare_paid,avg_cost_gap,'
       || 'readmit_rate_pct',
       sum(total_discharges)::BIGINT
FROM claims
UNION ALL
SELECT 'By_Provider_Type', 4, count(DISTINCT [provider_type]),
       'provider_type,num_providers,total_patients,avg_charges,avg_medicare,readmit_rate_pct',
       sum(total_discharges)::BIGINT
FROM matched
UNION ALL
SELECT 'By_Age_Group', 5, count(DISTINCT [patient_age_group]),
       'patient_age_group,total_patients,readmissions,readmit_rate_pct,avg_payment',
       sum(total_discharges)::BIGINT
FROM claims
UNION ALL
SELECT 'By_Year', 6, count(DISTINCT [discharge_year]),
       'discharge_year,total_patients,total_payments_M,avg_medicare_payment,readmit_rate_pct',
       sum(total_discharges)::BIGINT
FROM claims
