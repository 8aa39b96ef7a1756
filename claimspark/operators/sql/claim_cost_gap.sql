SELECT claim_id, round(100 * (avg_covered_charges - avg_medicare_payment)) / 100 AS cost_gap
FROM claims
