-- Age and occupation of employees in both tables.
SELECT d.employee_id, d.age, s.occupation FROM employee_demographics d JOIN employee_salary s ON d.employee_id = s.employee_id
