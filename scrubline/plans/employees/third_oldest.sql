-- Oldest first, NULL ages last, ties by id; skip two, take one.
SELECT * FROM employee_demographics ORDER BY age DESC NULLS LAST, employee_id ASC LIMIT 1 OFFSET 2
