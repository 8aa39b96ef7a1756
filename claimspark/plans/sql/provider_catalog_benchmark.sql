WITH means AS (
  SELECT provider_id,
         if(provider_type = 'Teaching Hospital', 1.3, 1) AS uplift,
         sum(total_discharges)::BIGINT AS total_patients,
         weighted_avg(base_pay, total_discharges) AS mean_base_pay,
         weighted_avg(base_charge, total_discharges) AS mean_base_charge,
         weighted_avg(avg_covered_charges, total_discharges) AS billed,
         weighted_avg(avg_total_payments, total_discharges) AS paid
  FROM claims JOIN providers USING (provider_id) JOIN drg_catalog USING (drg_code)
  WHERE total_discharges > 0 AND avg_covered_charges IS NOT NULL AND avg_total_payments IS NOT NULL
  GROUP BY provider_id, provider_type
)
SELECT provider_id, total_patients, mean_base_pay,
       billed / nullif(uplift * mean_base_charge, 0) AS billed_index,
       paid / nullif(uplift * mean_base_pay, 0) AS paid_index
FROM means
