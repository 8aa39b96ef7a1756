WITH latest AS (
  FROM claim_feed
  WHERE claim_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY submitted_at DESC, message_id DESC) = 1
), compared AS (
  SELECT m.claim_id,
         concat_ws(',',
           if(m.provider_id IS DISTINCT FROM c.provider_id, 'provider_id', NULL),
           if(m.drg_code IS DISTINCT FROM c.drg_code, 'drg_code', NULL),
           if(m.drg_description IS DISTINCT FROM c.drg_description, 'drg_description', NULL),
           if(m.diagnosis_category IS DISTINCT FROM c.diagnosis_category,
              'diagnosis_category', NULL),
           if(m.total_discharges IS DISTINCT FROM c.total_discharges, 'total_discharges', NULL),
           if(m.avg_covered_charges IS DISTINCT FROM c.avg_covered_charges,
              'avg_covered_charges', NULL),
           if(m.avg_total_payments IS DISTINCT FROM c.avg_total_payments,
              'avg_total_payments', NULL),
           if(m.avg_medicare_payment IS DISTINCT FROM c.avg_medicare_payment,
              'avg_medicare_payment', NULL),
           if(m.readmitted_30day IS DISTINCT FROM c.readmitted_30day, 'readmitted_30day', NULL),
           if(m.patient_age_group IS DISTINCT FROM c.patient_age_group, 'patient_age_group', NULL),
           if(m.discharge_year IS DISTINCT FROM c.discharge_year, 'discharge_year', NULL)
         ) AS differing,
         CASE WHEN c.claim_id IS NULL THEN if(m.is_void, NULL, 'insert')
              WHEN m.is_void THEN 'delete'
              WHEN differing <> '' THEN 'update' END AS change,
         if(m.is_void, 0, coalesce(round(m.avg_total_payments * 100) * m.total_discharges, 0))
           - coalesce(round(c.avg_total_payments * 100) * c.total_discharges, 0) AS cents
  FROM latest AS m LEFT JOIN claims AS c ON m.claim_id = c.claim_id
)
SELECT claim_id, change,
       if(change = 'update', differing, NULL) AS changed_columns,
       cents / 100 AS payment_delta
FROM compared
WHERE change IS NOT NULL
