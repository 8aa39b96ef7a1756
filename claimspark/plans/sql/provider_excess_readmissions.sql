WITH chances AS (
  SELECT *, sum(readmitted_30day) OVER stratum / sum(total_discharges) OVER stratum AS p
  FROM claims JOIN providers USING (provider_id)
  WHERE total_discharges > 0 AND readmitted_30day BETWEEN 0 AND total_discharges
  WINDOW stratum AS (PARTITION BY diagnosis_category, patient_age_group)
)
SELECT provider_id,
       sum(total_discharges)::BIGINT AS total_patients,
       sum(readmitted_30day)::BIGINT AS observed,
       sum(total_discharges * p) AS expected,
       observed / nullif(expected, 0) AS ratio,
       CASE WHEN abs(observed - expected) <= 3 * sqrt(sum(total_discharges * p * (1 - p)))
              THEN 'as_expected'
            WHEN observed > expected THEN 'high'
            ELSE 'low' END AS flag
FROM chances
GROUP BY provider_id
