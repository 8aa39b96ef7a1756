WITH cells AS (
  SELECT state, patient_age_group,
         sum(total_discharges) AS stays, sum(readmitted_30day) AS readmitted
  FROM claims JOIN providers USING (provider_id)
  WHERE total_discharges > 0 AND readmitted_30day BETWEEN 0 AND total_discharges
  GROUP BY ALL
), weights AS (
  SELECT patient_age_group, sum(stays) AS weight FROM cells GROUP BY ALL
)
SELECT state,
       sum(stays)::BIGINT AS total_patients,
       count(*) AS age_groups,
       100 * sum(readmitted) / sum(stays) AS crude_rate_pct,
       weighted_avg(100 * readmitted / stays, weight) AS standardized_rate_pct
FROM cells JOIN weights USING (patient_age_group)
GROUP BY state
