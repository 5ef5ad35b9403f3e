-- Manager occupations whose exact mean salary is above 75,000.
SELECT min(occupation) AS occupation, CAST(CAST((2 * CAST(sum(salary) AS HUGEINT) * 10000 + count(salary)) // (2 * count(salary)) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(14,4)) AS avg_salary
FROM employee_salary WHERE lower(strip_accents(replace(replace(occupation, 'ø', 'o'), 'Ø', 'O'))) LIKE '%manager%'
GROUP BY lower(strip_accents(replace(replace(occupation, 'ø', 'o'), 'Ø', 'O')))
HAVING count(salary) > 0 AND sum(salary) > 75000 * count(salary)
