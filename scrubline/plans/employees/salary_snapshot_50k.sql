-- Snapshot of pay rows with salary of at least 50,000.
SELECT * FROM employee_salary WHERE salary >= 50000
