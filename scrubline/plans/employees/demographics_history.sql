-- Every version of age and birth date with the span of time in which it held.
WITH u AS (
  SELECT employee_id, age, birth_date, updated_at,
         row_number() OVER (PARTITION BY employee_id, updated_at ORDER BY age DESC NULLS LAST, birth_date DESC NULLS LAST) AS rn
  FROM demographic_updates),
v AS (
  SELECT employee_id, first_name, last_name, age, gender, birth_date, CAST(NULL AS TIMESTAMP) AS valid_from FROM employee_demographics
  UNION ALL
  SELECT d.employee_id, d.first_name, d.last_name, u.age, d.gender, u.birth_date, u.updated_at
  FROM employee_demographics d JOIN u ON d.employee_id = u.employee_id AND u.rn = 1)
SELECT *, lead(valid_from) OVER (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM v
