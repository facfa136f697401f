SELECT file_id, line_no, player_name, age, nationality, score, club, market_value, salary, n_fields
FROM data_lines
WHERE NOT has_header
