SELECT drg_code, c.drg_description, c.diagnosis_category,
       count(*) AS claim_count,
       k.drg_description AS catalog_description,
       k.diagnosis_category AS catalog_category,
       CASE WHEN k.drg_description IS NULL THEN 'unknown_code'
            WHEN c.diagnosis_category = k.diagnosis_category THEN 'description'
            WHEN c.drg_description = k.drg_description THEN 'category'
            ELSE 'both' END AS issue
FROM claims AS c LEFT JOIN drg_catalog AS k USING (drg_code)
WHERE drg_code IS NOT NULL
  AND (c.drg_description = k.drg_description
       AND c.diagnosis_category = k.diagnosis_category) IS NOT TRUE
GROUP BY ALL
