SELECT file_name, line_no, file_id, player_name, age, nationality, score, club, market_value, salary
FROM records
WHERE source = 'roster_files' AND named AND defect IS NULL
  AND file_id IN (SELECT last(file_id ORDER BY landed_at, file_id) FROM roster_files GROUP BY file_name)
