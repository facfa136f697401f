SELECT continent_group, avg(score) AS mean_score
FROM merged LEFT JOIN homes USING (nationality)
GROUP BY continent_group
ORDER BY mean_score DESC NULLS LAST, continent_group NULLS LAST
LIMIT 1
