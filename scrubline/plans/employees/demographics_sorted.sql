-- Every employee with its place in the order gender (folded, NULL first), age descending (NULL last), id.
SELECT *, CAST(row_number() OVER (ORDER BY lower(strip_accents(replace(replace(gender, 'ø', 'o'), 'Ø', 'O'))) ASC NULLS FIRST, age DESC NULLS LAST, employee_id ASC) AS BIGINT) AS sort_position
FROM employee_demographics
