-- Demographics with the winning correction applied (latest update, then larger age, then later birth date).
WITH u AS (
  SELECT employee_id, age, birth_date,
         row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC, age DESC NULLS LAST, birth_date DESC NULLS LAST) AS rn
  FROM demographic_updates)
SELECT d.employee_id, d.first_name, d.last_name,
       CASE WHEN u.employee_id IS NOT NULL THEN u.age ELSE d.age END AS age,
       d.gender,
       CASE WHEN u.employee_id IS NOT NULL THEN u.birth_date ELSE d.birth_date END AS birth_date
FROM employee_demographics d LEFT JOIN (SELECT * FROM u WHERE rn = 1) u ON d.employee_id = u.employee_id
