SELECT nationality,
       nullif(regexp_replace(continent, '[''[:space:]]', '', 'g'), '') AS stated_continent,
       home AS lookup_continent,
       count(*) AS n_rows
FROM revised LEFT JOIN homes USING (nationality)
WHERE stated_continent IS DISTINCT FROM home
GROUP BY ALL
