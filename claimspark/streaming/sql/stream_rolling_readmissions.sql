WITH windowed AS (
  SELECT *, submitted_at::DATE - unnest(range(7))::INTEGER AS window_start
  FROM (SELECT DISTINCT * FROM claim_feed WHERE NOT is_void)
)
SELECT window_start, diagnosis_category,
       count(*) AS messages,
       sum(total_discharges)::BIGINT AS total_patients,
       round(10000 * sum(readmitted_30day) / nullif(total_patients, 0)) / 100 AS readmit_rate_pct
FROM windowed
GROUP BY window_start, diagnosis_category
