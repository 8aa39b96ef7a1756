SELECT drg_code,
       count(*) AS claim_count,
       avg(avg_covered_charges) AS mean_billed,
       weighted_avg(avg_covered_charges, total_discharges) AS weighted_mean_billed,
       stddev_samp(avg_covered_charges) AS stddev_billed,
       quantile_cont(avg_covered_charges, 0.25) AS p25,
       quantile_cont(avg_covered_charges, 0.5) AS p50,
       quantile_cont(avg_covered_charges, 0.75) AS p75,
       quantile_cont(avg_covered_charges, 0.95) AS p95
FROM claims
WHERE drg_code IS NOT NULL AND avg_covered_charges > 0 AND total_discharges > 0
GROUP BY drg_code
