SELECT (row_number() OVER (ORDER BY sum(market_value) DESC NULLS LAST, nationality))::INTEGER AS place,
       nationality, sum(market_value)::DECIMAL(28, 2) AS total_value
FROM merged
GROUP BY nationality
QUALIFY place <= 3
