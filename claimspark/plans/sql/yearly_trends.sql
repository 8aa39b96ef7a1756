SELECT discharge_year,
       sum(total_discharges)::BIGINT AS total_patients,
       round(sum((avg_total_payments * 100)::BIGINT * total_discharges) / 1000000) / 100
         AS total_payments_M,
       round(avg(round(avg_medicare_payment * 100))) / 100 AS avg_medicare_payment,
       round(10000 * sum(readmitted_30day) / nullif(total_patients, 0)) / 100 AS readmit_rate_pct
FROM claims
GROUP BY discharge_year
ORDER BY discharge_year NULLS FIRST
