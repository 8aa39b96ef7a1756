-- Rounding to eight decimals of a cent first restores halves that binary arithmetic just misses.
WITH drafts AS (
  SELECT *,
         if(provider_type = 'Teaching Hospital', 130, 100) AS cents_per_dollar,
         if(diagnosis_category IN ('Cardiovascular', 'Infectious'), 0.2, 0.1)::DOUBLE AS risk
  FROM claim_drafts JOIN providers USING (provider_id) JOIN drg_catalog USING (drg_code)
)
SELECT claim_id, provider_id, drg_code, drg_description, diagnosis_category, total_discharges,
       round(round(base_charge * cents_per_dollar * charge_factor, 8)) / 100 AS avg_covered_charges,
       round(round(base_pay * cents_per_dollar * pay_factor, 8)) / 100 AS avg_total_payments,
       round(round(round(avg_total_payments * 100) * medicare_share, 8)) / 100
         AS avg_medicare_payment,
       trunc(total_discharges * risk * readmit_factor)::BIGINT AS readmitted_30day,
       patient_age_group, discharge_year
FROM drafts
