-- Runs the legacy merge itself, pair by pair, and counts what comes out.
WITH lookup AS (SELECT nullif(COLUMNS(*), '') FROM countries),
enriched AS (
    SELECT row_id, row_number() OVER () AS copy_no,
           [player_name, age, nationality, score, club, market_value, continent] AS raw_key
    FROM (SELECT row_id, nullif(COLUMNS(* EXCLUDE (row_id)), '') FROM players)
    LEFT JOIN lookup ON nationality = country
),
later AS (
    SELECT [player_name, age, nationality, score, club, market_value, continent] AS raw_key
    FROM (SELECT nullif(COLUMNS(*), '') FROM revised_players)
),
paired AS (
    SELECT row_id, copy_no, coalesce(e.raw_key, r.raw_key) AS raw_key
    FROM enriched e FULL JOIN later r ON if(list_count(e.raw_key) = 7, e.raw_key, NULL) = r.raw_key
),
classified AS (
    SELECT *, to_json(raw_key) IN (SELECT to_json(raw_key) FROM enriched) AS is_listed
    FROM paired
    WHERE raw_key[1] IS NOT NULL AND raw_key[3] IS NOT NULL
)
SELECT regexp_replace(lower(raw_key[3]), '[[:space:]]', '', 'g') AS nationality,
       count(DISTINCT row_id) AS n_listed,
       count(DISTINCT copy_no) - count(DISTINCT row_id) AS n_from_lookup,
       count(copy_no) - count(DISTINCT copy_no) AS n_from_repeats,
       count(*) FILTER (copy_no IS NULL AND is_listed) AS n_from_nulls,
       count(*) FILTER (NOT is_listed) AS n_new,
       count(*) AS n_merged
FROM classified
GROUP BY ALL
