-- Labelled segments, distinct ignoring case and accents, least spelling kept.
WITH u AS (
  SELECT first_name, last_name, 'Old Man' AS label FROM employee_demographics WHERE age > 40 AND lower(strip_accents(replace(replace(gender, 'ø', 'o'), 'Ø', 'O'))) = 'male'
  UNION ALL
  SELECT first_name, last_name, 'Old Lady' FROM employee_demographics WHERE age > 40 AND lower(strip_accents(replace(replace(gender, 'ø', 'o'), 'Ø', 'O'))) = 'female'
  UNION ALL
  SELECT first_name, last_name, 'highly paid employee' FROM employee_salary WHERE salary > 70000
)
SELECT arg_min(first_name, [first_name, last_name, label]) AS first_name,
       arg_min(last_name, [first_name, last_name, label]) AS last_name,
       arg_min(label, [first_name, last_name, label]) AS label
FROM u GROUP BY lower(strip_accents(replace(replace(first_name, 'ø', 'o'), 'Ø', 'O'))), lower(strip_accents(replace(replace(last_name, 'ø', 'o'), 'Ø', 'O'))), lower(strip_accents(replace(replace(label, 'ø', 'o'), 'Ø', 'O')))
