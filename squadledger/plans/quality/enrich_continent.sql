SELECT row_id, nationality, home AS continent, continent_group,
       CASE WHEN home IS NULL THEN 'none'
            WHEN raw.nationality IN (SELECT country FROM countries) THEN 'exact'
            ELSE 'folded' END AS match_kind
FROM records LEFT JOIN homes USING (nationality)
WHERE source = 'players'
