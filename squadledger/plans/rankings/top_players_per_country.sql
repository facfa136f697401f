SELECT nationality,
       (row_number() OVER (PARTITION BY nationality ORDER BY market_value DESC, row_id))::INTEGER
           AS place,
       row_id, player_name, club, market_value
FROM (
    FROM roster
    WHERE market_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player_name, nationality ORDER BY market_value DESC, row_id) = 1
)
QUALIFY place <= 3
