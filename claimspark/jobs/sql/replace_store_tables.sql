WITH cells AS (
  SELECT 'claims' AS table_name,
         [claim_id, provider_id, drg_code, drg_description, diagnosis_category, patient_age_group]
           AS texts,
         [total_discharges, avg_covered_charges, avg_total_payments, avg_medicare_payment,
          readmitted_30day, discharge_year] AS numbers
  FROM claims
  UNION ALL
  SELECT 'providers', [provider_id, provider_name, state, provider_type], [bed_count]
  FROM providers
)
SELECT table_name,
       count(texts) AS row_count,
       coalesce(sum(len(texts) - list_count(texts) + len(numbers) - list_count(numbers)), 0)::BIGINT
         AS null_cells,
       coalesce(sum(length(array_to_string(texts, ''))), 0)::BIGINT AS text_chars
FROM (VALUES ('claims'), ('providers')) AS names (table_name) LEFT JOIN cells USING (table_name)
GROUP BY table_name
