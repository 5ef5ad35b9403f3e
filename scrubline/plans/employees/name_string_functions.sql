-- String functions over first names.
SELECT employee_id, first_name,
       CAST(strlen(first_name) AS INTEGER) AS name_bytes,
       upper(first_name) AS upper_name,
       left(first_name, 4) AS left4,
       right(first_name, 4) AS right4,
       substring(first_name, 3, 2) AS mid2,
       strftime(birth_date, '%m') AS birth_month,
       replace(first_name, 'a', 'z') AS replaced,
       CAST(instr(lower(strip_accents(replace(replace(first_name, 'ø', 'o'), 'Ø', 'O'))), 'an') AS INTEGER) AS pos_an,
       first_name || ' ' || last_name AS full_name
FROM employee_demographics
