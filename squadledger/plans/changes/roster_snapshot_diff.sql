WITH sides AS (
    SELECT player_name, nationality,
           list_sort(list(DISTINCT details) FILTER (source = 'players')) AS was,
           list_sort(list(DISTINCT details) FILTER (source = 'revised_players')) AS now
    FROM (SELECT *, struct_pack(age, score, club, market_value, salary) AS details
          FROM (FROM roster UNION ALL FROM revised))
    GROUP BY ALL
)
SELECT player_name, nationality,
       CASE WHEN was IS NULL THEN 'added'
            WHEN now IS NULL THEN 'removed'
            WHEN was IS NOT DISTINCT FROM now THEN 'unchanged'
            WHEN len(was) = 1 AND len(now) = 1 THEN 'changed'
            ELSE 'ambiguous' END AS status,
       CASE WHEN status = 'changed' THEN concat_ws(',',
           if(was[1].age IS DISTINCT FROM now[1].age, 'age', NULL),
           if(was[1].score IS DISTINCT FROM now[1].score, 'score', NULL),
           if(was[1].club IS DISTINCT FROM now[1].club, 'club', NULL),
           if(was[1].market_value IS DISTINCT FROM now[1].market_value, 'market_value', NULL),
           if(was[1].salary IS DISTINCT FROM now[1].salary, 'salary', NULL)) END AS changed_columns,
       if(status = 'changed', now[1].salary::DECIMAL(28, 2) - was[1].salary, NULL)::DECIMAL(28, 2)
           AS salary_delta
FROM sides
