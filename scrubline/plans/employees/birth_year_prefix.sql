-- Employees whose written birth date starts with 1989.
SELECT * FROM employee_demographics WHERE strftime(birth_date, '%Y-%m-%d') LIKE '1989%'
