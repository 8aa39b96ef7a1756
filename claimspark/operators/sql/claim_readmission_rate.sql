SELECT claim_id,
       round(10000 * readmitted_30day / nullif(total_discharges, 0)) / 100 AS readmission_rate_pct
FROM claims
