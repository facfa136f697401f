WITH delays AS (
    SELECT DISTINCT update_id,
           date_trunc('month', received_at AT TIME ZONE 'UTC')::DATE AS month_start,
           ceil((epoch_us(received_at) - epoch_us(issued_at)) / 3600e6)::BIGINT AS delay
    FROM salary_updates
    WHERE issued_at IS NOT NULL
)
SELECT month_start, n_updates,
       sorted_hours[(n_updates * 50 + 99) // 100] AS p50_hours,
       sorted_hours[(n_updates * 90 + 99) // 100] AS p90_hours,
       sorted_hours[(n_updates * 99 + 99) // 100] AS p99_hours,
       sorted_hours[n_updates] AS max_hours
FROM (
    SELECT month_start, count(*) AS n_updates, list(delay ORDER BY delay) AS sorted_hours
    FROM delays
    GROUP BY month_start
)
