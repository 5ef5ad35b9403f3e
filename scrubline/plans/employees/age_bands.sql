-- Age band per employee; first matching band wins.
SELECT employee_id, first_name, last_name,
       CASE WHEN age <= 30 THEN 'Young'
            WHEN age BETWEEN 31 AND 50 THEN 'Old'
            WHEN age >= 50 THEN 'On Death''s Door' END AS age_range
FROM employee_demographics
