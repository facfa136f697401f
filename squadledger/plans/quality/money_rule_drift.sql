SELECT nationality,
       count(*) AS n_rows,
       count(*) FILTER (market_value IS DISTINCT FROM coded_value) AS n_differing,
       sum(market_value)::DECIMAL(28, 2) AS total_value,
       sum(coded_value)::DECIMAL(28, 2) AS total_value_as_coded
FROM roster
GROUP BY nationality
