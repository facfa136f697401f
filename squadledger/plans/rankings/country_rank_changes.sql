SELECT *,
       rank() OVER (ORDER BY total_before DESC) AS rank_before,
       rank() OVER (ORDER BY total_after DESC) AS rank_after,
       rank_before - rank_after AS places_gained
FROM (
    SELECT nationality,
           coalesce(sum(own_salary), 0)::DECIMAL(28, 2) AS total_before,
           coalesce(sum(salary), 0)::DECIMAL(28, 2) AS total_after
    FROM merged
    GROUP BY nationality
)
