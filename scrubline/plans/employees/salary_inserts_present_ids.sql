-- Insert rows whose employee id already has a demographics row.
SELECT i.employee_id, i.first_name, i.last_name, i.occupation, i.salary, i.dept_id, i.inserted_at
FROM salary_inserts i WHERE i.employee_id IN (SELECT employee_id FROM employee_demographics)
