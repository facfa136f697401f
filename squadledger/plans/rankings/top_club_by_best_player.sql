SELECT club, max(market_value) AS max_value
FROM merged
GROUP BY club
ORDER BY max_value DESC NULLS LAST, club NULLS LAST
LIMIT 1
