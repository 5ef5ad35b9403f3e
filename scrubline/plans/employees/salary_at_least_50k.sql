-- Pay rows with a salary of at least 50,000.
SELECT * FROM employee_salary WHERE salary >= 50000
