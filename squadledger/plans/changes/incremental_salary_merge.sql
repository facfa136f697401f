SELECT player_name, nationality, salary, update_id, issued_at
FROM (FROM roster UNION ALL BY NAME FROM updates)
WHERE salary IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY player_name, nationality ORDER BY update_no DESC NULLS LAST, row_id DESC) = 1
