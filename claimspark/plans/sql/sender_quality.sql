SELECT provider_id,
       count(DISTINCT message_id) AS messages,
       count(*) - messages AS redeliveries,
       messages - count(DISTINCT (
         submitted_at, is_void, claim_id, drg_code, drg_description, diagnosis_category,
         total_discharges, avg_covered_charges, avg_total_payments, avg_medicare_payment,
         readmitted_30day, patient_age_group, discharge_year)) AS resends,
       count(DISTINCT message_id) FILTER (claim_id IS NULL) AS unkeyed_messages,
       count(DISTINCT message_id) FILTER (received_at > submitted_at + INTERVAL 24 HOURS)
         AS late_messages,
       round(10000 * late_messages / messages) / 100 AS late_pct
FROM claim_feed
GROUP BY provider_id
