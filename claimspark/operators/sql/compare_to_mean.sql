SELECT diagnosis_category,
       points / 100 AS readmit_rate_pct,
       avg(points) OVER () / 100 AS mean_rate,
       points > avg(points) OVER () AS above_mean
FROM (
  SELECT diagnosis_category,
         round(10000 * sum(readmitted_30day) / nullif(sum(total_discharges), 0)) AS points
  FROM claims
  GROUP BY ALL
)
