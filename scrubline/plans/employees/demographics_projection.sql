-- Names, birth date, age and age in ten years.
SELECT employee_id, first_name, last_name, birth_date, age, age + 10 AS "10_years_older"
FROM employee_demographics
