SELECT file_id, line_no, player_name, age, nationality, score, club, market_value, salary
FROM data_lines
WHERE has_header
