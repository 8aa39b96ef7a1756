WITH latest AS (
  FROM claim_feed
  WHERE claim_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY submitted_at DESC, message_id DESC) = 1
), changed AS (
  FROM provider_feed
  WHERE provider_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT 'claims' AS table_name, (SELECT count(*) FROM claims) AS loaded_rows,
       count(*) AS current_rows, count(*) AS rows_on_disk,
       sum(total_discharges)::BIGINT AS total_on_disk
FROM (SELECT total_discharges FROM claims ANTI JOIN latest USING (claim_id)
      UNION ALL SELECT total_discharges FROM latest WHERE NOT is_void)
UNION ALL
SELECT 'providers', (SELECT count(*) FROM providers), count(*), count(*), sum(bed_count)::BIGINT
FROM (SELECT bed_count FROM providers ANTI JOIN changed USING (provider_id)
      UNION ALL SELECT bed_count FROM changed)
