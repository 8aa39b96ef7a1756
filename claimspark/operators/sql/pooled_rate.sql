SELECT drg_code,
       round(10000 * sum(readmitted_30day) / nullif(sum(total_discharges), 0)) / 100
         AS readmit_rate_pct
FROM claims
GROUP BY drg_code
