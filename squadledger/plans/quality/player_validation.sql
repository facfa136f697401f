SELECT row_id, finding[1] AS column_name, finding[2] AS problem, finding[3] AS raw_text
FROM (
    SELECT row_id, unnest([
        ['player_name',
         CASE WHEN player_name IS NULL THEN 'missing' WHEN player_name = '' THEN 'blank' END,
         raw.player_name],
        ['nationality',
         CASE WHEN nationality IS NULL THEN 'missing' WHEN nationality = '' THEN 'blank' END,
         raw.nationality],
        ['age', CASE WHEN raw.age IS NOT NULL AND age IS NULL THEN 'unreadable' END, raw.age],
        ['score', CASE WHEN raw.score IS NOT NULL AND score IS NULL THEN 'unreadable' END, raw.score],
        ['market_value',
         CASE WHEN raw.market_value IS NOT NULL AND market_value IS NULL THEN 'unreadable'
              WHEN market_value < 0 THEN 'negative' END,
         raw.market_value],
        ['salary',
         CASE WHEN raw.salary IS NOT NULL AND salary IS NULL THEN 'unreadable'
              WHEN salary < 0 THEN 'negative' END,
         raw.salary]
    ]) AS finding
    FROM records
    WHERE source = 'players'
)
WHERE finding[2] IS NOT NULL
