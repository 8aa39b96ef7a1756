WITH chances AS (
  SELECT *, sum(readmitted_30day) OVER stratum / sum(total_discharges) OVER stratum AS p
  FROM claims JOIN providers USING (provider_id)
  WHERE total_discharges > 0 AND readmitted_30day BETWEEN 0 AND total_discharges
    AND avg_total_payments > 0
  WINDOW stratum AS (PARTITION BY diagnosis_category, patient_age_group)
), categories AS (
  SELECT provider_id,
         sum(total_discharges) >= 25 AS is_assessed,
         sum(total_discharges * avg_total_payments) AS payments,
         sum(readmitted_30day) / nullif(sum(total_discharges * p), 0) AS ratio
  FROM chances
  GROUP BY provider_id, diagnosis_category
)
SELECT provider_id,
       sum(payments) AS total_payments,
       count(*) FILTER (is_assessed) AS assessed_categories,
       coalesce(sum(payments * (ratio - 1)) FILTER (is_assessed AND ratio > 1), 0)
         AS excess_payments,
       least(100 * excess_payments / total_payments, 3) AS penalty_pct,
       least(excess_payments, 0.03 * total_payments) AS penalty
FROM categories
GROUP BY provider_id
