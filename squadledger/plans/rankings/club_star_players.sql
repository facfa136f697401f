SELECT row_id, club, player_name, nationality, market_value,
       (sum(market_value) OVER squad)::DECIMAL(28, 2) AS club_value,
       if(club_value > 0, market_value::DOUBLE / club_value::DOUBLE, NULL) AS value_share
FROM roster
WHERE club IS NOT NULL AND market_value IS NOT NULL
WINDOW squad AS (PARTITION BY club)
QUALIFY market_value = max(market_value) OVER squad
