SELECT nationality, home AS continent, count(*) AS n_rows,
       sum(market_value)::DECIMAL(28, 2) AS total_value, avg(score) AS mean_score
FROM roster JOIN homes USING (nationality)
WHERE home IN ('SA', 'NA')
GROUP BY nationality, home
