-- Distinct genders, equal values ignoring case and accents shown by their least spelling.
SELECT min(gender) AS gender FROM employee_demographics GROUP BY lower(strip_accents(replace(replace(gender, 'ø', 'o'), 'Ø', 'O')))
