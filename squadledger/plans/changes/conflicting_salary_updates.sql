SELECT player_name, nationality, issued_at,
       count(*) AS n_updates,
       min(salary) AS min_salary,
       max(salary) AS max_salary,
       max(update_id) AS winning_update_id,
       arg_max(salary, update_id) AS winning_salary
FROM updates
WHERE issued_at IS NOT NULL AND salary IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT salary) > 1
