WITH squads AS (
    SELECT file_id, list(DISTINCT json_array(player_name, nationality)::VARCHAR) AS squad
    FROM records
    WHERE source = 'roster_files' AND named AND defect IS NULL
    GROUP BY file_id
),
versions AS (
    SELECT file_name, lag(file_id) OVER same_name AS old_id, file_id AS new_id,
           coalesce(lag(squad) OVER same_name, []) AS old_squad, coalesce(squad, []) AS new_squad
    FROM roster_files LEFT JOIN squads USING (file_id)
    WINDOW same_name AS (PARTITION BY file_name ORDER BY landed_at, file_id)
)
SELECT file_name, old_id, new_id,
       len(list_intersect(old_squad, new_squad)) AS n_kept,
       len(new_squad) - n_kept AS n_added,
       len(old_squad) - n_kept AS n_dropped
FROM versions
WHERE old_id IS NOT NULL
