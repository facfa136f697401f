SELECT continent_group,
       (row_number() OVER (PARTITION BY continent_group ORDER BY sum(salary) DESC, club))::INTEGER
           AS place,
       club, count(*) AS n_rows, sum(salary)::DECIMAL(28, 2) AS total_salary
FROM roster LEFT JOIN homes USING (nationality)
WHERE club IS NOT NULL AND salary IS NOT NULL
GROUP BY continent_group, club
QUALIFY place <= 5
