SELECT (row_number() OVER (ORDER BY sum(market_value) DESC NULLS LAST, club NULLS LAST))::INTEGER
           AS place,
       club, sum(market_value)::DECIMAL(28, 2) AS total_value
FROM merged
GROUP BY club
QUALIFY place <= 5
