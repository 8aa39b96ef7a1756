WITH categories AS (
  SELECT diagnosis_category,
         sum(total_discharges)::BIGINT AS total_patients,
         sum(readmitted_30day) AS readmitted,
         avg(round(avg_covered_charges * 100)) AS billed_cents,
         avg(round(avg_medicare_payment * 100)) AS medicare_cents
  FROM claims
  GROUP BY ALL
)
SELECT diagnosis_category,
       total_patients,
       round(billed_cents) / 100 AS avg_billed,
       round(medicare_cents) / 100 AS avg_medicare_paid,
       round(round(billed_cents - medicare_cents, 7)) / 100 AS avg_cost_gap,
       round(10000 * readmitted / nullif(total_patients, 0)) / 100 AS readmit_rate_pct
FROM categories
ORDER BY avg_billed DESC NULLS LAST, diagnosis_category NULLS FIRST
