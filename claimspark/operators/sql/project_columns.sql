SELECT claim_id AS claim,
       total_discharges AS stays,
       readmitted_30day AS readmitted_stays,
       avg_covered_charges AS billed_per_stay,
       avg_total_payments AS paid_per_stay
FROM claims
