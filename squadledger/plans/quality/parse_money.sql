SELECT row_id,
       market_value AS value_amount,
       CASE WHEN raw.market_value IS NULL THEN 'missing'
            WHEN market_value IS NULL THEN 'unreadable' ELSE 'ok' END AS value_status,
       salary AS salary_amount,
       CASE WHEN raw.salary IS NULL THEN 'missing'
            WHEN salary IS NULL THEN 'unreadable' ELSE 'ok' END AS salary_status
FROM records
WHERE source = 'players'
