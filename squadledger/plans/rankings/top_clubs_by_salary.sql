SELECT (row_number() OVER (ORDER BY sum(salary) DESC NULLS LAST, club NULLS LAST))::INTEGER AS place,
       club, sum(salary)::DECIMAL(28, 2) AS total_salary
FROM merged
GROUP BY club
QUALIFY place <= 5
