SELECT *, round(1000 * total_patients / nullif(sum(total_patients) OVER (), 0)) / 10 AS share_pct
FROM (
  SELECT diagnosis_category, sum(total_discharges)::BIGINT AS total_patients
  FROM claims
  GROUP BY ALL
)
