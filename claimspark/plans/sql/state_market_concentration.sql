WITH shares AS (
  SELECT state, diagnosis_category,
         sum(total_discharges) AS stays,
         100 * stays / sum(stays) OVER (PARTITION BY state, diagnosis_category) AS share_pct
  FROM claims JOIN providers USING (provider_id)
  WHERE total_discharges > 0
  GROUP BY state, diagnosis_category, provider_id
)
SELECT state, diagnosis_category,
       count(*) AS num_providers,
       sum(stays)::BIGINT AS total_patients,
       max(share_pct) AS largest_share_pct,
       sum(share_pct * share_pct) AS hhi
FROM shares
GROUP BY ALL
