-- Name and salary of the lowest employee id with a pay row.
SELECT first_name, last_name, salary FROM employee_salary
WHERE employee_id = (SELECT min(employee_id) FROM employee_salary)
