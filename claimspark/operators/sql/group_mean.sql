SELECT drg_code, round(avg(round(avg_total_payments * 100))) / 100 AS avg_payment
FROM claims
GROUP BY drg_code
