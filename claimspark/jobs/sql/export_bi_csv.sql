WITH matched AS (FROM claims JOIN providers USING (provider_id))
SELECT 'claims_flat' AS table_name, count(*) AS row_count FROM matched
UNION ALL SELECT 'summary_by_state', count(DISTINCT [state]) FROM matched
UNION ALL SELECT 'summary_by_diagnosis', count(DISTINCT [diagnosis_category]) FROM claims
UNION ALL SELECT 'summary_by_provider', count(DISTINCT [provider_type]) FROM matched
UNION ALL SELECT 'summary_by_age', count(DISTINCT [patient_age_group]) FROM claims
UNION ALL SELECT 'summary_by_year', count(DISTINCT [discharge_year]) FROM claims
