-- Every pay row beside the overall mean salary.
SELECT first_name, salary, (SELECT CAST(CAST((2 * CAST(sum(salary) AS HUGEINT) * 10000 + count(salary)) // (2 * count(salary)) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(14,4)) FROM employee_salary) AS avg_salary FROM employee_salary
