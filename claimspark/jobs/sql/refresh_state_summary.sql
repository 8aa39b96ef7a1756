WITH current_claims AS (
  FROM (FROM claim_feed WHERE claim_id IS NOT NULL UNION ALL BY NAME FROM claims)
  QUALIFY row_number() OVER (
    PARTITION BY claim_id ORDER BY submitted_at DESC NULLS LAST, message_id DESC) = 1
), current_providers AS (
  FROM (FROM provider_feed UNION ALL BY NAME FROM providers)
  QUALIFY row_number() OVER (
    PARTITION BY provider_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT state,
       count(*) AS total_claims,
       sum(total_discharges)::BIGINT AS total_patients,
       sum(readmitted_30day)::BIGINT AS total_readmissions,
       round(10000 * total_readmissions / nullif(total_patients, 0)) / 100 AS readmission_rate_pct,
       round(avg(round(avg_covered_charges * 100))) / 100 AS avg_billed,
       round(avg(round(avg_medicare_payment * 100))) / 100 AS avg_medicare_paid,
       round(avg(round(avg_total_payments * 100))) / 100 AS avg_total_payment
FROM current_claims JOIN current_providers USING (provider_id)
WHERE is_void IS NOT TRUE
GROUP BY state
