SELECT continent_group, count(*) AS n_rows, count(score) AS n_scored, avg(score) AS mean_score
FROM roster LEFT JOIN homes USING (nationality)
GROUP BY continent_group
