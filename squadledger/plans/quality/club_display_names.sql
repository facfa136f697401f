SELECT club,
       first(spelling ORDER BY n DESC, spelling) AS display_name,
       count(*) AS n_spellings,
       sum(n)::BIGINT AS n_rows
FROM (
    SELECT club, trim(regexp_replace(raw.club, '[[:space:]]+', ' ', 'g'), ' ') AS spelling,
           count(*) AS n
    FROM records
    WHERE source = 'players' AND club IS NOT NULL
    GROUP BY ALL
)
GROUP BY club
