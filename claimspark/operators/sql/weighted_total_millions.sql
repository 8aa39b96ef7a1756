SELECT drg_code,
       round(sum((avg_total_payments * 100)::BIGINT * total_discharges) / 1000000) / 100
         AS total_payments_M
FROM claims
GROUP BY drg_code
