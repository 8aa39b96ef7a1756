WITH ages AS (
  SELECT patient_age_group,
         sum(total_discharges)::BIGINT AS total_patients,
         round(10000 * sum(readmitted_30day) / nullif(total_patients, 0)) / 100 AS readmit_rate_pct
  FROM claims
  GROUP BY patient_age_group
)
SELECT patient_age_group,
       total_patients,
       round(1000 * total_patients / nullif(sum(total_patients) OVER (), 0)) / 10 AS share_pct,
       readmit_rate_pct,
       patient_age_group || chr(10) || '(' || (readmit_rate_pct + 0) || '% readmit)' AS label
FROM ages
ORDER BY readmit_rate_pct DESC NULLS LAST, patient_age_group NULLS FIRST
