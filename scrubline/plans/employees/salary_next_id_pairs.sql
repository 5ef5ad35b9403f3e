-- Pay rows paired with the pay rows whose id is one higher.
SELECT a.employee_id AS emp_santa, a.first_name AS first_name_santa, a.last_name AS last_name_santa,
       b.employee_id AS emp_id, b.first_name, b.last_name
FROM employee_salary a JOIN employee_salary b ON a.employee_id + 1 = b.employee_id
