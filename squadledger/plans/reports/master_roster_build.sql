WITH mentions AS (
    SELECT r.*,
           row_number() OVER (
               ORDER BY issued_at NULLS FIRST, update_id, landed_at, file_id, line_no, row_id) AS turn
    FROM records r LEFT JOIN (SELECT file_id, landed_at FROM roster_files) USING (file_id)
    WHERE named AND defect IS NULL
),
offers AS (
    SELECT *, list_position(['salary_updates', 'revised_players', 'roster_files', 'players'], source)
               AS precedence
    FROM (
        SELECT source, player_name, nationality,
               arg_max(COLUMNS('^(age|score|club|market_value|salary|positions|scout_note)$'), turn)
        FROM mentions WHERE source <> 'revised_players' GROUP BY ALL
        UNION ALL BY NAME
        SELECT source, player_name, nationality,
               max(COLUMNS('^(age|score|club|market_value|salary)$'))
        FROM mentions WHERE source = 'revised_players' GROUP BY ALL
    )
)
SELECT player_name, arg_min(age, precedence) AS age, nationality,
       arg_min(score, precedence) AS score, arg_min(club, precedence) AS club,
       arg_min(market_value, precedence) AS market_value, arg_min(salary, precedence) AS salary,
       regexp_replace(max(positions), '[[:space:]]', '', 'g') AS positions,
       regexp_replace(max(scout_note), '[[:space:]]', '', 'g') AS scout_note,
       home AS continent,
       arg_min(source, precedence) FILTER (salary IS NOT NULL) AS salary_source,
       ((count(DISTINCT age) > 1)::INTEGER + (count(DISTINCT score) > 1)::INTEGER
        + (count(DISTINCT club) > 1)::INTEGER + (count(DISTINCT market_value) > 1)::INTEGER
        + (count(DISTINCT salary) > 1)::INTEGER) AS n_disputed
FROM offers LEFT JOIN homes USING (nationality)
GROUP BY player_name, nationality, home
