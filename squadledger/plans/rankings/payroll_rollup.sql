SELECT CASE grouping(continent_group, nationality, club)
           WHEN 0 THEN 'club' WHEN 1 THEN 'nationality' WHEN 3 THEN 'continent' ELSE 'all'
       END AS grain,
       continent_group, nationality, club,
       count(*) AS n_rows,
       count(DISTINCT (player_name, nationality)) AS n_players,
       sum(salary)::DECIMAL(28, 2) AS total_salary,
       sum(market_value)::DECIMAL(28, 2) AS total_value,
       avg(score) AS mean_score
FROM roster LEFT JOIN homes USING (nationality)
GROUP BY ROLLUP (continent_group, nationality, club)
HAVING count(*) > 0
