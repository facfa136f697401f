SELECT (row_number() OVER (ORDER BY sum(salary) DESC NULLS LAST, nationality))::INTEGER AS place,
       nationality, sum(salary)::DECIMAL(28, 2) AS total_salary
FROM merged
GROUP BY nationality
QUALIFY place <= 3
