SELECT *,
       rank() OVER (ORDER BY total_value DESC) AS value_rank,
       rank() OVER (ORDER BY total_salary DESC) AS salary_rank,
       (sum(total_value) OVER (ORDER BY total_value DESC, club))::DECIMAL(28, 2) AS running_value
FROM (
    SELECT club,
           count(*) AS n_rows,
           coalesce(sum(market_value), 0)::DECIMAL(28, 2) AS total_value,
           coalesce(sum(salary), 0)::DECIMAL(28, 2) AS total_salary
    FROM roster
    WHERE club IS NOT NULL
    GROUP BY club
)
