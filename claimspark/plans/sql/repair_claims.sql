WITH spellings AS (
  SELECT kind, spelling, bool_or(is_known) AS is_known,
         regexp_replace(upper(translate(spelling, ' ' || chr(9) || chr(160), '')),
                        '^(\D*)0+(\d)', '\1\2') AS bare
  FROM (SELECT 'id' AS kind, provider_id AS spelling, true AS is_known FROM providers
        UNION SELECT 'id', provider_id, false FROM claims
        UNION SELECT 'code', drg_code, true FROM drg_catalog
        UNION SELECT 'code', drg_code, false FROM claims)
  GROUP BY kind, spelling
), mended AS (
  SELECT odd.kind, odd.spelling, min(known.spelling) AS standard
  FROM spellings AS odd JOIN spellings AS known USING (kind, bare)
  WHERE known.is_known AND NOT odd.is_known
  GROUP BY odd.kind, odd.spelling
  HAVING count(*) = 1
), keyed AS (
  SELECT claims.*, coalesce(i.standard, provider_id) AS id, coalesce(d.standard, drg_code) AS code
  FROM claims
  LEFT JOIN mended AS i ON i.kind = 'id' AND i.spelling = provider_id
  LEFT JOIN mended AS d ON d.kind = 'code' AND d.spelling = drg_code
)
SELECT claim_id,
       id AS provider_id,
       code AS drg_code,
       coalesce(k.drg_description, c.drg_description) AS drg_description,
       coalesce(k.diagnosis_category, c.diagnosis_category) AS diagnosis_category,
       total_discharges, avg_covered_charges, avg_total_payments, avg_medicare_payment,
       readmitted_30day, patient_age_group, discharge_year,
       nullif(concat_ws(',',
         if(id <> c.provider_id, 'provider_id', NULL),
         if(code <> c.drg_code, 'drg_code', NULL),
         if(k.drg_code IS NOT NULL AND k.drg_description IS DISTINCT FROM c.drg_description,
            'drg_description', NULL),
         if(k.drg_code IS NOT NULL AND k.diagnosis_category IS DISTINCT FROM c.diagnosis_category,
            'diagnosis_category', NULL)), '') AS repaired_columns
FROM keyed AS c LEFT JOIN drg_catalog AS k ON k.drg_code = c.code
