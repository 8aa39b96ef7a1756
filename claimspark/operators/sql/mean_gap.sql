SELECT drg_code,
       round(round(avg(round(avg_covered_charges * 100))
                   - avg(round(avg_medicare_payment * 100)), 7)) / 100 AS avg_cost_gap
FROM claims
GROUP BY drg_code
