-- New pay rows with the age and birth date known at their arrival.
WITH u AS (
  SELECT employee_id, age, birth_date, updated_at,
         row_number() OVER (PARTITION BY employee_id, updated_at ORDER BY age DESC NULLS LAST, birth_date DESC NULLS LAST) AS rn
  FROM demographic_updates),
s AS (SELECT *, row_number() OVER () AS n FROM salary_inserts),
l AS (
  SELECT s.n, u.age, u.birth_date, u.updated_at, row_number() OVER (PARTITION BY s.n ORDER BY u.updated_at DESC) AS k
  FROM s JOIN u ON s.employee_id = u.employee_id AND u.rn = 1 AND u.updated_at <= s.inserted_at)
SELECT s.employee_id, s.first_name, s.last_name, s.occupation, s.salary, s.inserted_at,
       CASE WHEN d.employee_id IS NULL THEN NULL WHEN l.n IS NULL THEN d.age ELSE l.age END AS age,
       CASE WHEN d.employee_id IS NULL THEN NULL WHEN l.n IS NULL THEN d.birth_date ELSE l.birth_date END AS birth_date,
       CASE WHEN d.employee_id IS NOT NULL THEN l.updated_at END AS known_since
FROM s LEFT JOIN employee_demographics d ON s.employee_id = d.employee_id LEFT JOIN l ON s.n = l.n AND l.k = 1
