WITH means AS (
  SELECT provider_id, provider_type,
         round(avg(round(avg_covered_charges * 100))) / 100 AS avg_billed
  FROM claims JOIN providers USING (provider_id)
  WHERE avg_covered_charges IS NOT NULL
  GROUP BY ALL
)
SELECT *,
       count(*) OVER peers AS peer_count,
       avg(avg_billed) OVER peers AS peer_mean,
       stddev_samp(avg_billed) OVER peers AS peer_stddev,
       coalesce(peer_stddev > 0 AND avg_billed > peer_mean + 3 * peer_stddev, false) AS is_outlier
FROM means
WINDOW peers AS (PARTITION BY provider_type)
