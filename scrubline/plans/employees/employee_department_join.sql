-- Employees with pay row and department, present in all three tables.
SELECT d.*, s.occupation, s.salary, s.dept_id, p.department_name
FROM employee_demographics d JOIN employee_salary s ON d.employee_id = s.employee_id
JOIN departments p ON s.dept_id = p.department_id
