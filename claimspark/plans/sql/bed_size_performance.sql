WITH banded AS (
  SELECT *,
         CASE WHEN bed_count BETWEEN 1 AND 99 THEN '1-99'
              WHEN bed_count BETWEEN 100 AND 299 THEN '100-299'
              WHEN bed_count BETWEEN 300 AND 499 THEN '300-499'
              WHEN bed_count >= 500 THEN '500+'
              ELSE 'unknown' END AS bed_band,
         row_number() OVER (PARTITION BY provider_id) = 1 AS is_first_claim
  FROM claims JOIN providers USING (provider_id)
)
SELECT provider_type, bed_band,
       count(DISTINCT provider_id) AS num_providers,
       (sum(bed_count) FILTER (is_first_claim AND bed_band <> 'unknown'))::BIGINT AS total_beds,
       sum(total_discharges)::BIGINT AS total_patients,
       round(100 * total_patients / total_beds) / 100 AS patients_per_bed,
       round(avg(round(avg_covered_charges * 100))) / 100 AS avg_charges,
       round(10000 * sum(readmitted_30day) / nullif(total_patients, 0)) / 100 AS readmit_rate_pct
FROM banded
GROUP BY provider_type, bed_band
