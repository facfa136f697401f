WITH levels AS (
    SELECT source, age::VARCHAR AS age, nationality, score::VARCHAR AS score, club,
           if(market_value < 1, 'below 1', '10^' || (length(floor(market_value)::VARCHAR) - 1))
               AS market_value,
           if(salary < 1, 'below 1', '10^' || (length(floor(salary)::VARCHAR) - 1)) AS salary
    FROM (FROM roster UNION ALL FROM revised)
),
counts AS (
    SELECT column_name, level,
           count(*) FILTER (source = 'players') AS n_old,
           count(*) FILTER (source = 'revised_players') AS n_new
    FROM levels UNPIVOT INCLUDE NULLS (
        level FOR column_name IN (age, nationality, score, club, market_value, salary))
    GROUP BY ALL
),
shifts AS (
    SELECT *,
           n_new * sum(n_old) OVER whole - n_old * sum(n_new) OVER whole AS shift,
           nullif(sum(n_old) OVER whole * sum(n_new) OVER whole, 0) AS denominator
    FROM counts
    WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name,
       count(*) AS n_levels,
       count(*) FILTER (n_old = 0) AS n_appeared,
       count(*) FILTER (n_new = 0) AS n_vanished,
       sum(abs(shift)) / denominator / 2 AS distance,
       first(level ORDER BY abs(shift) DESC, level NULLS FIRST) AS top_level,
       first(shift ORDER BY abs(shift) DESC, level NULLS FIRST) / denominator AS top_shift
FROM shifts
GROUP BY column_name, denominator
