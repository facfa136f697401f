WITH rules AS (SELECT unnest(['exact', 'null_safe', 'merge_key', 'player_key']) AS match_rule),
keyed AS (
    SELECT row_id, update_id,
           unnest(['exact', 'null_safe', 'merge_key', 'player_key']) AS match_rule,
           unnest([
               if(list_count(raw_key) = 6, to_json(raw_key), NULL),
               to_json(raw_key),
               json_array(player_name, age, nationality, score, club, market_value::VARCHAR),
               json_array(player_name, nationality)
           ]) AS match_key
    FROM (
        SELECT *, [raw.player_name, raw.age, raw.nationality, raw.score, raw.club, raw.market_value]
                      AS raw_key
        FROM (FROM roster UNION ALL BY NAME FROM updates)
    )
),
counted AS (
    SELECT *,
           if(match_key IS NULL, 0, count(row_id) OVER same_key) AS n_rows,
           if(match_key IS NULL, 0, count(update_id) OVER same_key) AS n_updates
    FROM keyed
    WINDOW same_key AS (PARTITION BY match_rule, match_key)
)
SELECT match_rule,
       count(update_id) FILTER (n_rows = 0) AS n_unmatched,
       count(update_id) FILTER (n_rows = 1) AS n_single,
       count(update_id) FILTER (n_rows > 1) AS n_multiple,
       count(row_id) FILTER (n_updates > 0) AS n_rows_hit
FROM rules LEFT JOIN counted USING (match_rule)
GROUP BY match_rule
