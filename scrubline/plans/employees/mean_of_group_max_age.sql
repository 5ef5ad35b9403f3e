-- Plain mean of the per-gender maximum ages.
WITH m AS (SELECT max(age) AS max_age FROM employee_demographics GROUP BY lower(strip_accents(replace(replace(gender, 'ø', 'o'), 'Ø', 'O'))))
SELECT CAST(CAST((2 * CAST(sum(max_age) AS HUGEINT) * 10000 + count(max_age)) // (2 * count(max_age)) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(14,4)) AS avg_max_age FROM m
