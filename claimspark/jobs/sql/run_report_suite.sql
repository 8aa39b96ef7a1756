WITH matched AS (
  FROM claims JOIN providers USING (provider_id)
), candidates AS (
  SELECT 'readmission_hotspot' AS finding, state AS subject,
         round(10000 * sum(readmitted_30day) / nullif(sum(total_discharges), 0)) / 100 AS value,
         0 AS tie_break
  FROM matched GROUP BY state
  UNION ALL
  SELECT 'costliest_diagnosis', diagnosis_category,
         round(avg(round(avg_covered_charges * 100))) / 100, 0
  FROM claims GROUP BY diagnosis_category
  UNION ALL
  SELECT 'best_provider_type', provider_type,
         round(10000 * sum(readmitted_30day) / nullif(sum(total_discharges), 0)) / 100,
         -round(avg(round(avg_covered_charges * 100)))
  FROM matched GROUP BY provider_type
  UNION ALL
  SELECT 'peak_payment_year', discharge_year::VARCHAR,
         round(sum((avg_total_payments * 100)::BIGINT * total_discharges) / 1000000) / 100,
         coalesce(discharge_year, '-inf'::DOUBLE)
  FROM claims GROUP BY discharge_year
)
SELECT finding, subject, value,
       CASE finding WHEN 'costliest_diagnosis' THEN format('${:,}', printf('%.0f', value)::BIGINT)
                    WHEN 'peak_payment_year' THEN '$' || (value + 0) || 'M'
                    ELSE (value + 0) || '%' END AS label
FROM candidates
WHERE value IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY finding
  ORDER BY if(finding = 'best_provider_type', value, -value), tie_break NULLS LAST,
           subject NULLS FIRST) = 1
