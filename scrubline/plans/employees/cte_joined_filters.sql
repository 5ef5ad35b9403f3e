-- Born after 1985-01-01 and paid more than 50,000.
WITH d AS (SELECT employee_id, gender, birth_date FROM employee_demographics WHERE birth_date > DATE '1985-01-01'),
s AS (SELECT employee_id, salary FROM employee_salary WHERE salary > 50000)
SELECT d.employee_id, d.gender, d.birth_date, s.salary FROM d JOIN s ON d.employee_id = s.employee_id
