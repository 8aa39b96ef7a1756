WITH latest AS (
  FROM claim_feed
  WHERE claim_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY submitted_at DESC, message_id DESC) = 1
)
SELECT * FROM claims ANTI JOIN latest USING (claim_id)
UNION ALL
SELECT * EXCLUDE (message_id, submitted_at, received_at, is_void) FROM latest WHERE NOT is_void
