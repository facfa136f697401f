WITH paid AS (
    SELECT player_name, nationality, {'club': club, 'salary': salary} AS terms, (1, update_no) AS turn,
           date_trunc('month', issued_at AT TIME ZONE 'UTC') AS issued,
           date_trunc('month', received_at AT TIME ZONE 'UTC') AS received
    FROM updates
    WHERE issued_at IS NOT NULL AND salary IS NOT NULL
    UNION ALL
    SELECT player_name, nationality, {'club': club, 'salary': salary}, (0, row_id),
           TIMESTAMP '-infinity', TIMESTAMP '-infinity'
    FROM roster
    WHERE salary IS NOT NULL
),
awaited AS (
    SELECT DISTINCT player_name, nationality, unnest(range(issued, received, INTERVAL 1 MONTH)) AS month
    FROM paid
    WHERE issued < received
),
restated AS (
    SELECT month, player_name, nationality,
           last(terms ORDER BY turn) FILTER (received <= month) AS reported,
           last(terms ORDER BY turn) AS final
    FROM awaited JOIN paid USING (player_name, nationality)
    WHERE issued <= month
    GROUP BY ALL
    HAVING reported IS DISTINCT FROM final
),
entries AS (
    SELECT month, player_name, nationality, final AS terms, 1 AS sign FROM restated
    UNION ALL
    SELECT month, player_name, nationality, reported, -1 FROM restated WHERE reported IS NOT NULL
)
SELECT month::DATE AS month_start, terms.club,
       count(DISTINCT (player_name, nationality)) AS n_restated,
       sum(sign)::BIGINT AS players_change,
       sum(terms.salary::DECIMAL(28, 2) * sign)::DECIMAL(28, 2) AS payroll_change
FROM entries
GROUP BY ALL
