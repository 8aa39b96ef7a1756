SELECT * FROM claims
ORDER BY avg_covered_charges DESC NULLS LAST, claim_id
