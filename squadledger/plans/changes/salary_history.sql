WITH moments AS (
    SELECT player_name, nationality, issued_at, arg_max(salary, update_id) AS salary
    FROM updates
    WHERE issued_at IS NOT NULL AND salary IS NOT NULL
    GROUP BY ALL
),
starts AS (
    FROM moments
    QUALIFY salary IS DISTINCT FROM
        lag(salary) OVER (PARTITION BY player_name, nationality ORDER BY issued_at)
)
SELECT player_name, nationality,
       (row_number() OVER career)::INTEGER AS version_no,
       salary,
       issued_at AS valid_from,
       lead(issued_at) OVER career AS valid_to
FROM starts
WINDOW career AS (PARTITION BY player_name, nationality ORDER BY issued_at)
