WITH names AS (
    SELECT table_name,
           unnest(['player_name', 'age', 'nationality', 'score', 'club', 'market_value', 'salary'])
               AS column_name
    FROM (SELECT unnest(['players', 'revised_players', 'salary_updates']) AS table_name)
),
texts AS (
    SELECT table_name, column_name, text, count(*) AS n,
           regexp_replace(lower(text), '[[:space:]]', '', 'g') AS folded
    FROM (SELECT source AS table_name, raw.* FROM records)
        UNPIVOT INCLUDE NULLS (
            text FOR column_name IN (player_name, age, nationality, score, club, market_value, salary)
        )
    GROUP BY ALL
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (folded = ''), 0)::BIGINT AS n_blank,
       count(text) AS n_distinct,
       count(DISTINCT folded) AS n_distinct_folded,
       max(length(text))::INTEGER AS max_length,
       first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_text,
       max(n) FILTER (text IS NOT NULL) AS top_count
FROM names LEFT JOIN texts USING (table_name, column_name)
GROUP BY table_name, column_name
