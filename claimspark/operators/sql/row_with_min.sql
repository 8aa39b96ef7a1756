SELECT * FROM claims
WHERE avg_total_payments = (SELECT min(avg_total_payments) FROM claims)
ORDER BY claim_id
LIMIT 1
