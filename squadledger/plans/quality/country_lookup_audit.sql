SELECT country,
       count(*) AS n_entries,
       count(DISTINCT code) AS n_codes,
       min(code) AS continent,
       CASE WHEN n_codes > 1 THEN 'conflict' WHEN n_codes = 0 THEN 'no_code'
            WHEN n_entries > 1 THEN 'repeated' ELSE 'ok' END AS status,
       (SELECT count(*) FROM roster WHERE nationality = country) AS n_players
FROM country_codes
GROUP BY country
