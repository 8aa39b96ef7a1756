WITH latest AS (
  FROM claim_feed
  WHERE claim_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY submitted_at DESC, message_id DESC) = 1
), binned AS (
  SELECT message_id IS NOT NULL AS is_new, drg_code, diagnosis_category, patient_age_group,
         length(bin(total_discharges))::VARCHAR AS total_discharges,
         length(bin(floor(avg_covered_charges)::BIGINT))::VARCHAR AS avg_covered_charges,
         length(bin(floor(avg_total_payments)::BIGINT))::VARCHAR AS avg_total_payments
  FROM (FROM claims UNION ALL BY NAME FROM latest WHERE NOT is_void)
), counts AS (
  SELECT column_name,
         count(*) FILTER (NOT is_new) + 0.5 AS stored_claims,
         count(*) FILTER (is_new) + 0.5 AS incoming_claims
  FROM binned UNPIVOT INCLUDE NULLS (bin FOR column_name IN (COLUMNS(* EXCLUDE is_new)))
  GROUP BY column_name, bin
), shares AS (
  SELECT column_name,
         stored_claims / sum(stored_claims) OVER (PARTITION BY column_name) AS p,
         incoming_claims / sum(incoming_claims) OVER (PARTITION BY column_name) AS q
  FROM counts
)
SELECT column_name, count(*) AS bins, sum((q - p) * ln(q / p)) AS stability_index
FROM shares
GROUP BY column_name
