WITH starting AS (
    SELECT player_name, nationality, arg_max(salary, row_id) AS starting_salary
    FROM roster WHERE salary > 0 GROUP BY ALL
)
SELECT *, if(salary > previous_salary, 'up', 'down') AS direction
FROM (
    SELECT update_id, player_name, nationality,
           coalesce(lag(salary) OVER (PARTITION BY player_name, nationality ORDER BY update_no),
                    starting_salary) AS previous_salary,
           salary
    FROM updates LEFT JOIN starting USING (player_name, nationality)
    WHERE salary > 0
)
WHERE salary >= previous_salary::DECIMAL(28, 2) * 10 OR salary::DECIMAL(28, 2) * 10 <= previous_salary
