-- Salary beside the mean salary of the gender group.
WITH j AS (SELECT d.employee_id, d.first_name, d.last_name, d.gender, s.salary, lower(strip_accents(replace(replace(d.gender, 'ø', 'o'), 'Ø', 'O'))) AS g
           FROM employee_demographics d JOIN employee_salary s ON d.employee_id = s.employee_id),
grp AS (SELECT g, min(gender) AS label, CAST(CAST((2 * CAST(sum(salary) AS HUGEINT) * 10000 + count(salary)) // (2 * count(salary)) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(14,4)) AS avg_gender_salary FROM j GROUP BY g)
SELECT j.first_name, j.last_name, grp.label AS gender, j.salary, grp.avg_gender_salary
FROM j JOIN grp ON j.g IS NOT DISTINCT FROM grp.g
