-- Not female (ignoring case and accents) and born after 1985-01-01 or id below 10.
SELECT * FROM employee_demographics
WHERE NOT (lower(strip_accents(replace(replace(gender, 'ø', 'o'), 'Ø', 'O'))) = 'female')
  AND (birth_date > DATE '1985-01-01' OR employee_id < 10)
