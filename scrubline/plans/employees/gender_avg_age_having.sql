-- Gender groups whose exact mean age is above 40.
SELECT min(gender) AS gender, CAST(CAST((2 * CAST(sum(age) AS HUGEINT) * 10000 + count(age)) // (2 * count(age)) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(14,4)) AS avg_age
FROM employee_demographics GROUP BY lower(strip_accents(replace(replace(gender, 'ø', 'o'), 'Ø', 'O')))
HAVING count(age) > 0 AND sum(age) > 40 * count(age)
