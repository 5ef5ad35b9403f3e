-- Every pay row with its demographics or NULLs.
SELECT d.employee_id AS dem_employee_id, d.first_name AS dem_first_name, d.last_name AS dem_last_name,
       d.age AS dem_age, d.gender AS dem_gender, d.birth_date AS dem_birth_date,
       s.employee_id AS sal_employee_id, s.first_name AS sal_first_name, s.last_name AS sal_last_name,
       s.occupation AS sal_occupation, s.salary AS sal_salary, s.dept_id AS sal_dept_id
FROM employee_demographics d RIGHT JOIN employee_salary s ON d.employee_id = s.employee_id
