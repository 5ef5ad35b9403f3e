-- One new demographics row per new employee id, from its earliest insert.
SELECT employee_id,
       arg_min(first_name, struct_pack(t := inserted_at, f := first_name, l := last_name)) AS first_name,
       arg_min(last_name, struct_pack(t := inserted_at, f := first_name, l := last_name)) AS last_name,
       CAST(NULL AS INTEGER) AS age, CAST(NULL AS VARCHAR) AS gender, CAST(NULL AS DATE) AS birth_date
FROM salary_inserts
WHERE employee_id NOT IN (SELECT employee_id FROM employee_demographics)
GROUP BY employee_id
