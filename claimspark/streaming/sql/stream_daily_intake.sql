SELECT submitted_at::DATE AS submitted_date,
       count(*) AS messages,
       count(*) FILTER (is_void) AS voids,
       count(*) FILTER (received_at > submitted_at + INTERVAL 24 HOURS) AS late_messages,
       count(DISTINCT provider_id) AS active_providers,
       sum((avg_total_payments * 100)::BIGINT * total_discharges) FILTER (NOT is_void) / 100
         AS submitted_payments
FROM (SELECT DISTINCT * FROM claim_feed)
GROUP BY ALL
