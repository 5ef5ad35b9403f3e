-- Row number, rank and dense rank of salary within each gender group.
WITH j AS (SELECT d.employee_id, d.first_name, d.last_name, d.gender, s.salary, lower(strip_accents(replace(replace(d.gender, 'ø', 'o'), 'Ø', 'O'))) AS g
           FROM employee_demographics d JOIN employee_salary s ON d.employee_id = s.employee_id),
lab AS (SELECT g, min(gender) AS label FROM j GROUP BY g)
SELECT j.employee_id, j.first_name, j.last_name, lab.label AS gender, j.salary,
       CAST(row_number() OVER (PARTITION BY j.g ORDER BY j.salary DESC NULLS LAST, j.employee_id) AS INTEGER) AS row_num,
       CAST(rank() OVER (PARTITION BY j.g ORDER BY j.salary DESC NULLS LAST) AS INTEGER) AS rank_num,
       CAST(dense_rank() OVER (PARTITION BY j.g ORDER BY j.salary DESC NULLS LAST) AS INTEGER) AS dense_rank_num
FROM j JOIN lab ON j.g IS NOT DISTINCT FROM lab.g
