WITH terms AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(issued_at)))::DATE AS issued_in
    FROM (FROM roster UNION ALL BY NAME FROM updates WHERE issued_at IS NOT NULL)
    WHERE salary IS NOT NULL
),
months AS (SELECT DISTINCT issued_in AS month_start FROM terms WHERE issued_in IS NOT NULL)
SELECT month_start, club, count(*) AS n_players, sum(salary)::DECIMAL(28, 2) AS payroll
FROM (
    SELECT month_start, club, salary
    FROM months JOIN terms ON coalesce(issued_in, '-infinity'::DATE) <= month_start
    QUALIFY row_number() OVER (PARTITION BY month_start, player_name, nationality
                               ORDER BY update_no DESC NULLS LAST, row_id DESC) = 1
)
GROUP BY ALL
