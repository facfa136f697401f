SELECT row_id, player_name, age, nationality, score, club, market_value, salary,
       count(*) OVER copies AS n_copies,
       count(DISTINCT salary) OVER copies AS n_salaries
FROM roster
WINDOW copies AS (PARTITION BY player_name, age, nationality, score, club, market_value)
QUALIFY row_number() OVER (copies ORDER BY salary IS NULL, row_id DESC) = 1
