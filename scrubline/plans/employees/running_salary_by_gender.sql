-- Running salary total per gender group in id order; equal ids share a total.
WITH j AS (SELECT d.employee_id, d.first_name, d.last_name, d.gender, s.salary, lower(strip_accents(replace(replace(d.gender, 'ø', 'o'), 'Ø', 'O'))) AS g
           FROM employee_demographics d JOIN employee_salary s ON d.employee_id = s.employee_id),
lab AS (SELECT g, min(gender) AS label FROM j GROUP BY g)
SELECT j.employee_id, j.first_name, j.last_name, lab.label AS gender, j.salary,
       CAST(sum(j.salary) OVER (PARTITION BY j.g ORDER BY j.employee_id RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_total
FROM j JOIN lab ON j.g IS NOT DISTINCT FROM lab.g
