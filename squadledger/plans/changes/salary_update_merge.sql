SELECT row_id, player_name, age, nationality, score, club, market_value, salary, home AS continent,
       CASE WHEN row_id IS NULL THEN 'inserted' WHEN update_id IS NULL THEN 'kept'
            ELSE 'updated' END AS outcome
FROM merged LEFT JOIN homes USING (nationality)
