SELECT player_name,
       arg_max(age, turn) AS age,
       nationality,
       arg_max(score, turn) AS score,
       arg_max(club, turn) AS club,
       arg_max(market_value, turn) AS market_value,
       arg_max(salary, turn) AS salary,
       count(update_id) AS n_updates,
       CASE WHEN count(row_id) = 0 THEN 'inserted' WHEN n_updates = 0 THEN 'kept'
            ELSE 'updated' END AS outcome
FROM (
    SELECT *, row_number() OVER (ORDER BY update_no NULLS FIRST, row_id) AS turn
    FROM (FROM roster UNION ALL BY NAME FROM updates)
)
GROUP BY player_name, nationality
