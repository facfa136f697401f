SELECT club,
       count(gained) AS n_in,
       count(lost) AS n_out,
       coalesce(sum(gained), 0)::DECIMAL(28, 2) AS value_in,
       coalesce(sum(lost), 0)::DECIMAL(28, 2) AS value_out,
       (value_in - value_out)::DECIMAL(28, 2) AS net_value
FROM (
    SELECT joined_club AS club, worth AS gained FROM moves
    UNION ALL BY NAME SELECT left_club AS club, worth AS lost FROM moves
)
GROUP BY club
