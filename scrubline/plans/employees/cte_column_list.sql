-- Per-gender salary statistics over the joined rows.
WITH j AS (SELECT d.gender, s.salary FROM employee_demographics d JOIN employee_salary s ON d.employee_id = s.employee_id)
SELECT min(gender) AS gender, CAST(CAST((2 * CAST(sum(salary) AS HUGEINT) * 10000 + count(salary)) // (2 * count(salary)) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(14,4)) AS avg_sal, max(salary) AS max_sal, min(salary) AS min_sal, count(salary) AS count_sal
FROM j GROUP BY lower(strip_accents(replace(replace(gender, 'ø', 'o'), 'Ø', 'O')))
