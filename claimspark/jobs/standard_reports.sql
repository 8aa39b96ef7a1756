-- The six standard reports in Spark SQL; a starting point for scripts of your own.
--
-- Amounts are summed as decimals, so results do not depend on partitioning. Claims are combined
-- per provider before any join, so a busy provider cannot overload a task.

/* States; the highest readmission rate comes first. */
WITH per_provider AS (
  SELECT provider_id,
         count(*) AS claim_rows,
         sum(total_discharges) AS stays,
         sum(readmitted_30day) AS readmitted,
         sum(avg_total_payments::DECIMAL(18, 2)) AS paid,
         count(avg_total_payments) AS paid_rows
  FROM claims
  GROUP BY ALL
)
SELECT state,
       sum(claim_rows) AS total_claims,
       sum(stays) AS total_patients,
       sum(readmitted) AS total_readmissions,
       round(try_divide(100BD * total_readmissions, total_patients), 2)::DOUBLE
         AS readmission_rate_pct,
       round(try_divide(sum(paid)::DECIMAL(24, 2), sum(paid_rows)), 2)::DOUBLE AS avg_payment
FROM per_provider JOIN providers USING (provider_id)
GROUP BY state
ORDER BY readmission_rate_pct DESC NULLS LAST, state NULLS FIRST;

/* Diagnosis categories; the highest mean bill comes first. */
WITH per_category AS (
  SELECT diagnosis_category,
         sum(total_discharges) AS total_patients,
         sum(readmitted_30day) AS readmitted,
         try_divide(sum(avg_covered_charges::DECIMAL(18, 2)), count(avg_covered_charges)) AS bill,
         try_divide(sum(avg_medicare_payment::DECIMAL(18, 2)), count(avg_medicare_payment))
           AS medicare
  FROM claims
  GROUP BY ALL
)
SELECT diagnosis_category,
       total_patients,
       round(bill, 2)::DOUBLE AS avg_billed,
       round(medicare, 2)::DOUBLE AS avg_medicare_paid,
       round(bill - medicare, 2)::DOUBLE AS avg_cost_gap,
       round(try_divide(100BD * readmitted, total_patients), 2)::DOUBLE AS readmit_rate_pct
FROM per_category
ORDER BY avg_billed DESC NULLS LAST, diagnosis_category NULLS FIRST;

/* Provider types; the highest mean bill comes first. */
WITH per_provider AS (
  SELECT provider_id,
         sum(total_discharges) AS stays,
         sum(readmitted_30day) AS readmitted,
         sum(avg_covered_charges::DECIMAL(18, 2)) AS billed,
         count(avg_covered_charges) AS billed_rows,
         sum(avg_medicare_payment::DECIMAL(18, 2)) AS medicare,
         count(avg_medicare_payment) AS medicare_rows
  FROM claims
  GROUP BY ALL
)
SELECT provider_type,
       count(*) AS num_providers,
       sum(stays) AS total_patients,
       round(try_divide(sum(billed)::DECIMAL(24, 2), sum(billed_rows)), 2)::DOUBLE AS avg_charges,
       round(try_divide(sum(medicare)::DECIMAL(24, 2), sum(medicare_rows)), 2)::DOUBLE
         AS avg_medicare,
       round(try_divide(100BD * sum(readmitted), sum(stays)), 2)::DOUBLE AS readmit_rate_pct
FROM per_provider JOIN providers USING (provider_id)
GROUP BY provider_type
ORDER BY avg_charges DESC NULLS LAST, provider_type NULLS FIRST;

/* Age groups; the highest readmission rate comes first. */
WITH per_age AS (
  SELECT patient_age_group,
         sum(total_discharges) AS total_patients,
         sum(readmitted_30day) AS readmissions,
         try_divide(sum(avg_total_payments::DECIMAL(18, 2)), count(avg_total_payments)) AS paid
  FROM claims
  GROUP BY ALL
)
SELECT * EXCEPT (paid),
       round(try_divide(100BD * readmissions, total_patients), 2)::DOUBLE AS readmit_rate_pct,
       round(paid, 2)::DOUBLE AS avg_payment
FROM per_age
ORDER BY readmit_rate_pct DESC NULLS LAST, patient_age_group NULLS FIRST;

/* Discharge years; the earliest comes first. */
WITH per_year AS (
  SELECT discharge_year,
         sum(total_discharges) AS total_patients,
         sum(readmitted_30day) AS readmitted,
         sum(avg_total_payments::DECIMAL(16, 2) * total_discharges) AS payments,
         try_divide(sum(avg_medicare_payment::DECIMAL(18, 2)), count(avg_medicare_payment))
           AS medicare
  FROM claims
  GROUP BY ALL
)
SELECT discharge_year,
       total_patients,
       (round(payments, -4) / 1000000)::DOUBLE AS total_payments_M,
       round(medicare, 2)::DOUBLE AS avg_medicare_payment,
       round(try_divide(100BD * readmitted, total_patients), 2)::DOUBLE AS readmit_rate_pct
FROM per_year
ORDER BY discharge_year NULLS FIRST;

/* The ten providers with the highest mean bill. */
WITH per_provider AS (
  SELECT provider_id,
         count(*) AS total_claims,
         sum(total_discharges) AS total_patients,
         sum(readmitted_30day) AS readmitted,
         try_divide(sum(avg_covered_charges::DECIMAL(18, 2)), count(avg_covered_charges)) AS bill
  FROM claims
  GROUP BY ALL
)
SELECT * EXCEPT (bed_count, readmitted, bill),
       round(bill, 2)::DOUBLE AS avg_billed,
       round(try_divide(100BD * readmitted, total_patients), 2)::DOUBLE AS readmit_rate_pct
FROM providers JOIN per_provider USING (provider_id)
ORDER BY avg_billed DESC NULLS LAST, provider_id
LIMIT 10;
