WITH categories AS (
  SELECT diagnosis_category,
         round(avg(round(avg_covered_charges * 100))) / 100 AS billed,
         round(avg(round(avg_medicare_payment * 100))) / 100 AS paid
  FROM claims
  GROUP BY ALL
), bars AS (
  SELECT *, 'Avg Billed' AS series, billed AS amount FROM categories
  UNION ALL
  SELECT *, 'Avg Medicare Paid', paid FROM categories
)
SELECT diagnosis_category, series, amount, printf('$%.0fK', amount / 1000) AS label
FROM bars
ORDER BY billed DESC NULLS LAST, diagnosis_category NULLS FIRST, series
