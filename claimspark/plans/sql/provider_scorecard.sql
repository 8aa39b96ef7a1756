WITH measures AS (
  SELECT provider_id, state, provider_type,
         count(claim_id) AS total_claims,
         sum(total_discharges)::BIGINT AS total_patients,
         round(avg(round(avg_covered_charges * 100))) / 100 AS avg_billed,
         round(10000 * sum(readmitted_30day) / nullif(total_patients, 0)) / 100 AS readmit_rate_pct
  FROM providers LEFT JOIN claims USING (provider_id)
  GROUP BY provider_id, state, provider_type
)
SELECT *,
       if(avg_billed IS NULL, NULL, rank() OVER (ORDER BY avg_billed DESC NULLS LAST)) AS cost_rank,
       if(avg_billed IS NULL, NULL,
          rank() OVER (PARTITION BY state ORDER BY avg_billed DESC NULLS LAST)) AS state_cost_rank,
       if(readmit_rate_pct IS NULL, NULL,
          rank() OVER (PARTITION BY provider_type ORDER BY readmit_rate_pct NULLS LAST))
         AS type_readmit_rank
FROM measures
