SELECT DISTINCT *, received_at::DATE AS received_date FROM claim_feed WHERE claim_id IS NOT NULL
