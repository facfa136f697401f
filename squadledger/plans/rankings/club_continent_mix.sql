SELECT club,
       count(*) AS n_rows,
       count(*) FILTER (continent_group = 'AF') AS n_af,
       count(*) FILTER (continent_group = 'America') AS n_america,
       count(*) FILTER (continent_group = 'AN') AS n_an,
       count(*) FILTER (continent_group = 'AS') AS n_as,
       count(*) FILTER (continent_group = 'EU') AS n_eu,
       count(*) FILTER (continent_group = 'OC') AS n_oc,
       n_rows - n_af - n_america - n_an - n_as - n_eu - n_oc AS n_other,
       count(DISTINCT nationality) AS n_nationalities
FROM roster LEFT JOIN homes USING (nationality)
GROUP BY club
