SELECT claim_id, 'missing_value' AS rule, provider_id FROM claims
WHERE claim_id NOT IN (SELECT claim_id FROM claims WHERE COLUMNS(*) IS NOT NULL)
UNION ALL
SELECT claim_id, 'no_discharges', provider_id FROM claims
WHERE total_discharges <= 0
UNION ALL
SELECT claim_id, 'readmissions_out_of_range', provider_id FROM claims
WHERE readmitted_30day < 0 OR readmitted_30day > total_discharges
UNION ALL
SELECT claim_id, 'negative_amount', provider_id FROM claims
WHERE least(avg_covered_charges, avg_total_payments, avg_medicare_payment) < 0
UNION ALL
SELECT claim_id, 'medicare_above_total', provider_id FROM claims
WHERE avg_medicare_payment > avg_total_payments
