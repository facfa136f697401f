SELECT row_id, player_name, age, nationality, score, club, market_value, salary,
       regexp_replace(positions, '[[:space:]]', '', 'g') AS positions,
       regexp_replace(scout_note, '[[:space:]]', '', 'g') AS scout_note
FROM roster
