SELECT avg(points) / 100 AS mean_rate
FROM (
  SELECT round(10000 * sum(readmitted_30day) / nullif(sum(total_discharges), 0)) AS points
  FROM claims JOIN providers USING (provider_id)
  GROUP BY state
)
