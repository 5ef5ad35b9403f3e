-- Tiered raise and Finance bonus with department names from a left join.
SELECT s.first_name, s.last_name, s.salary, p.department_name,
       CAST(CASE WHEN s.salary < 50000 THEN CAST(s.salary AS DECIMAL(10,0)) * CAST(1.05 AS DECIMAL(3,2))
                 WHEN s.salary > 50000 THEN CAST(s.salary AS DECIMAL(10,0)) * CAST(1.07 AS DECIMAL(3,2)) END AS DECIMAL(13,2)) AS new_salary,
       CAST(CASE WHEN lower(strip_accents(replace(replace(p.department_name, 'ø', 'o'), 'Ø', 'O'))) = 'finance' THEN CAST(s.salary AS DECIMAL(10,0)) * CAST(0.10 AS DECIMAL(3,2)) END AS DECIMAL(13,2)) AS bonus
FROM employee_salary s LEFT JOIN departments p ON s.dept_id = p.department_id
