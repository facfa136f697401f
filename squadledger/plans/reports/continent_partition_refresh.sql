SELECT nationality, home AS continent, count(*) AS n_rows,
       sum(salary)::DECIMAL(28, 2) AS total_salary
FROM (FROM roster UNION ALL FROM revised) LEFT JOIN homes USING (nationality)
WHERE source = if(home IN ('SA', 'NA'), 'revised_players', 'players')
GROUP BY nationality, home
