-- Pay rows at or above 50,000 (set 1) and at or above 10,000 (set 2).
SELECT 1 AS result_set, * FROM employee_salary WHERE salary >= 50000
UNION ALL
SELECT 2 AS result_set, * FROM employee_salary WHERE salary >= 10000
