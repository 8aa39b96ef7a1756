WITH states AS (
  SELECT state, round(10000 * sum(readmitted_30day) / nullif(sum(total_discharges), 0)) AS points
  FROM claims JOIN providers USING (provider_id)
  GROUP BY state
)
SELECT state,
       points / 100 AS readmission_rate_pct,
       avg(points) OVER () / 100 AS mean_rate,
       points > avg(points) OVER () AS above_mean,
       printf('%.1f%%', points / 100) AS label
FROM states
ORDER BY points NULLS LAST, state NULLS FIRST
