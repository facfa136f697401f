SELECT nationality, n_rows,
       amounts[(n_rows * 25 + 99) // 100] AS p25,
       amounts[(n_rows * 50 + 99) // 100] AS p50,
       amounts[(n_rows * 75 + 99) // 100] AS p75,
       amounts[(n_rows * 90 + 99) // 100] AS p90
FROM (
    SELECT nationality, count(*) AS n_rows, list(salary ORDER BY salary) AS amounts
    FROM roster
    WHERE salary IS NOT NULL
    GROUP BY nationality
)
