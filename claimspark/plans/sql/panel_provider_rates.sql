SELECT provider_type,
       round(10000 * sum(readmitted_30day) / nullif(sum(total_discharges), 0)) / 100
         AS readmit_rate_pct,
       printf('%.1f%%', readmit_rate_pct) AS label
FROM claims JOIN providers USING (provider_id)
GROUP BY provider_type
ORDER BY round(avg(round(avg_covered_charges * 100))) DESC NULLS LAST, provider_type NULLS FIRST
