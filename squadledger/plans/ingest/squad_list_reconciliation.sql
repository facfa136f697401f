WITH newest AS (
    SELECT file_id
    FROM roster_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1
),
listed AS (
    SELECT DISTINCT player_name, nationality, club, true AS in_list
    FROM records SEMI JOIN newest USING (file_id)
    WHERE named AND defect IS NULL AND club IS NOT NULL
),
squads AS (SELECT DISTINCT player_name, nationality, club, true AS in_squad FROM roster),
people AS (SELECT DISTINCT player_name, nationality, true AS in_roster FROM roster)
SELECT club,
       count(in_list) AS n_listed,
       count(*) FILTER (in_list AND in_squad) AS n_confirmed,
       count(*) FILTER (in_squad IS NULL AND in_roster) AS n_elsewhere,
       count(*) FILTER (in_roster IS NULL) AS n_unknown,
       count(*) FILTER (in_list IS NULL) AS n_missing
FROM listed
FULL JOIN squads USING (player_name, nationality, club)
LEFT JOIN people USING (player_name, nationality)
GROUP BY club
HAVING n_listed > 0
