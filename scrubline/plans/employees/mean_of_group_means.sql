-- Plain mean of the per-gender mean salaries.
WITH j AS (SELECT d.gender, s.salary FROM employee_demographics d JOIN employee_salary s ON d.employee_id = s.employee_id),
g AS (SELECT CAST(sum(salary) AS DOUBLE) / count(salary) AS m FROM j GROUP BY lower(strip_accents(replace(replace(gender, 'ø', 'o'), 'Ø', 'O'))))
SELECT CAST(avg(m) AS DOUBLE) AS avg_of_avg_sal FROM g
