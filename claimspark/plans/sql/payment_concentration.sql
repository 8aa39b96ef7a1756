WITH paid AS (
  SELECT provider_id, sum((avg_total_payments * 100)::BIGINT * total_discharges) AS cents
  FROM claims JOIN providers USING (provider_id)
  GROUP BY provider_id
  HAVING cents IS NOT NULL
)
SELECT provider_id,
       cents / 100 AS total_payments,
       row_number() OVER largest_first AS place,
       100 * sum(cents) OVER largest_first / nullif(sum(cents) OVER (), 0) AS cumulative_share_pct
FROM paid
WINDOW largest_first AS (ORDER BY cents DESC, provider_id)
