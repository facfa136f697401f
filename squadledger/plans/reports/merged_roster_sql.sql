SELECT club, positions, continent_group, count(*) AS n_rows, count(scout_note) AS n_noted,
       sum(salary)::DECIMAL(28, 2) AS total_salary,
       first(scout_note ORDER BY salary DESC NULLS LAST, row_id) FILTER (scout_note IS NOT NULL)
           AS top_note
FROM merged
LEFT JOIN (
    SELECT row_id, regexp_replace(COLUMNS('^(positions|scout_note)$'), '[[:space:]]', '', 'g')
    FROM players
) USING (row_id)
LEFT JOIN homes USING (nationality)
GROUP BY ALL
