SELECT row_id, nationality, club, salary,
       rank() OVER (ORDER BY salary DESC) AS overall_rank,
       rank() OVER (PARTITION BY nationality ORDER BY salary DESC) AS country_rank,
       if(club IS NULL, NULL, rank() OVER (PARTITION BY club ORDER BY salary DESC)) AS club_rank
FROM roster
WHERE salary IS NOT NULL
