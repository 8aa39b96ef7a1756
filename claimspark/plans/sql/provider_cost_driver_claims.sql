WITH paid AS (
  SELECT claim_id, provider_id, (avg_total_payments * 100)::BIGINT * total_discharges AS cents
  FROM claims
  WHERE provider_id IS NOT NULL AND avg_total_payments > 0 AND total_discharges > 0
), placed AS (
  SELECT *,
         row_number() OVER largest_first AS place,
         sum(cents) OVER largest_first AS so_far,
         sum(cents) OVER (PARTITION BY provider_id) AS total
  FROM paid
  WINDOW largest_first AS (PARTITION BY provider_id ORDER BY cents DESC, claim_id)
)
SELECT claim_id, provider_id, place,
       cents / 100 AS payments,
       100 * so_far / total AS cumulative_share_pct
FROM placed
WHERE 5 * (so_far - cents) < 4 * total
