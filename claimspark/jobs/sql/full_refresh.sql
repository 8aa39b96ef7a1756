WITH priced AS (
  SELECT discharge_year, total_discharges,
         round(round(base_pay * if(provider_type = 'Teaching Hospital', 130, 100) * pay_factor, 8))
           AS paid_cents,
         round(round(paid_cents * medicare_share, 8)) AS medicare_cents,
         trunc(total_discharges
               * if(diagnosis_category IN ('Cardiovascular', 'Infectious'), 0.2, 0.1)::DOUBLE
               * readmit_factor) AS readmitted
  FROM claim_drafts JOIN providers USING (provider_id) JOIN drg_catalog USING (drg_code)
)
SELECT discharge_year,
       sum(total_discharges)::BIGINT AS total_patients,
       round(sum(paid_cents::BIGINT * total_discharges) / 1000000) / 100 AS total_payments_M,
       round(avg(medicare_cents)) / 100 AS avg_medicare_payment,
       round(10000 * sum(readmitted) / nullif(total_patients, 0)) / 100 AS readmit_rate_pct
FROM priced
GROUP BY discharge_year
