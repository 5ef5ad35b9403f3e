-- Violations of the declared constraints, one row per rule.
SELECT 'employee_demographics' AS table_name, 'not_null' AS rule, 'employee_id' AS column_name, CAST(count(*) FILTER (WHERE employee_id IS NULL) AS BIGINT) AS violations FROM employee_demographics
UNION ALL SELECT 'employee_salary', 'not_null', 'employee_id', count(*) FILTER (WHERE employee_id IS NULL) FROM employee_salary
UNION ALL SELECT 'employee_salary', 'not_null', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM employee_salary
UNION ALL SELECT 'employee_salary', 'not_null', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM employee_salary
UNION ALL SELECT 'departments', 'not_null', 'department_id', count(*) FILTER (WHERE department_id IS NULL) FROM departments
UNION ALL SELECT 'departments', 'not_null', 'department_name', count(*) FILTER (WHERE department_name IS NULL) FROM departments
UNION ALL SELECT 'employee_demographics', 'unique', 'employee_id', coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM employee_demographics WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1)
UNION ALL SELECT 'departments', 'unique', 'department_id', coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM departments WHERE department_id IS NOT NULL GROUP BY department_id HAVING count(*) > 1)
UNION ALL SELECT 'employee_demographics', 'max_length', 'first_name', count(*) FILTER (WHERE length(first_name) > 50) FROM employee_demographics
UNION ALL SELECT 'employee_demographics', 'max_length', 'last_name', count(*) FILTER (WHERE length(last_name) > 50) FROM employee_demographics
UNION ALL SELECT 'employee_demographics', 'max_length', 'gender', count(*) FILTER (WHERE length(gender) > 10) FROM employee_demographics
UNION ALL SELECT 'employee_salary', 'max_length', 'first_name', count(*) FILTER (WHERE length(first_name) > 50) FROM employee_salary
UNION ALL SELECT 'employee_salary', 'max_length', 'last_name', count(*) FILTER (WHERE length(last_name) > 50) FROM employee_salary
UNION ALL SELECT 'employee_salary', 'max_length', 'occupation', count(*) FILTER (WHERE length(occupation) > 50) FROM employee_salary
UNION ALL SELECT 'departments', 'max_length', 'department_name', count(*) FILTER (WHERE length(department_name) > 50) FROM departments
