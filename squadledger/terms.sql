-- The terms that the SQL definitions share, as common table expressions over the input tables.

-- The non-blank lines of the roster files, cut into fields.
numbered_lines AS (
    SELECT * EXCLUDE (lines),
           generate_subscripts(lines, 1)::INTEGER AS line_no,
           unnest(lines) AS line_text
    FROM (
        SELECT * EXCLUDE (csv_text),
               regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM roster_files
    )
),
split_lines AS (
    SELECT *,
           [
               nullif(
                   CASE WHEN starts_with(field, ',"')
                        THEN replace(regexp_extract(field, '^,"((?:\\"|[^"])*)', 1), '\"', '"')
                        ELSE field[2:] END,
                   '')
               FOR field IN regexp_extract_all(',' || line_text, ',(?:"(?:\\"|[^"])*"?)?[^,]*')
           ] AS fields
    FROM numbered_lines
    WHERE regexp_matches(line_text, '[^[:space:]]')
),
first_lines AS (
    SELECT file_id, line_no AS first_no, line_text AS first_text, len(fields) AS width,
           [regexp_replace(lower(field), '[[:space:]]', '', 'g') FOR field IN fields] AS labels
    FROM split_lines
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)
),
data_lines AS (
    SELECT file_id, file_name, has_header, line_no, line_text, fields, width,
           len(fields)::INTEGER AS n_fields,
           fields[if(has_header, list_position(labels, 'name'), 1)] AS player_name,
           fields[if(has_header, list_position(labels, 'age'), 2)] AS age,
           fields[if(has_header, list_position(labels, 'nationality'), 3)] AS nationality,
           fields[if(has_header, list_position(labels, 'overallscore'), 4)] AS score,
           fields[if(has_header, list_position(labels, 'club'), 5)] AS club,
           fields[if(has_header, list_position(labels, 'value'), 6)] AS market_value,
           fields[if(has_header, list_position(labels, 'salary'), 7)] AS salary,
           CASE WHEN has_header AND line_text = first_text THEN 'header_repeat'
                WHEN len(fields) < if(has_header, width, 7) THEN 'too_few_fields'
                WHEN len(fields) > if(has_header, width, 7) THEN 'too_many_fields' END AS defect
    FROM split_lines JOIN first_lines USING (file_id)
    WHERE NOT (has_header AND line_no = first_no)
),

-- Every row of every source, cleaned. Its raw text stays in the column raw.
raw_records AS NOT MATERIALIZED (
    SELECT 'players' AS source, * FROM players
    UNION ALL BY NAME SELECT 'revised_players' AS source, * FROM revised_players
    UNION ALL BY NAME SELECT 'salary_updates' AS source, * FROM salary_updates
    UNION ALL BY NAME SELECT 'roster_files' AS source, * FROM data_lines
),
records AS NOT MATERIALIZED (
    SELECT * EXCLUDE (player_name, nationality, club, age, score, market_value, salary, coded_value),
           regexp_replace(lower(COLUMNS('^(player_name|nationality|club)$')), '[[:space:]]', '', 'g'),
           TRY_CAST(regexp_extract(
               regexp_replace(COLUMNS('^(age|score)$'), '[[:space:]]', '', 'g'),
               '^[0-9]{1,9}$') AS INTEGER),
           TRY_CAST(replace(replace(regexp_extract(
               regexp_replace(COLUMNS('^(market_value|salary|coded_value)$'), '[^A-Za-z0-9.-]', '', 'g'),
               '^-?[0-9]+(\.[0-9]+)?[MK]?$'), 'M', 'e6'), 'K', 'e3') AS DECIMAL(18, 2))
    FROM (
        SELECT *,
               player_name IS NOT NULL AND nationality IS NOT NULL AS named,
               regexp_replace(market_value, '[.-]', '', 'g') AS coded_value,
               struct_pack(player_name, age, nationality, score, club, market_value, salary) AS raw
        FROM raw_records
    )
),
roster AS (SELECT * FROM records WHERE source = 'players' AND named),
revised AS (SELECT * FROM records WHERE source = 'revised_players' AND named),
deliveries AS (SELECT * FROM records WHERE source = 'salary_updates' AND named),
updates AS (
    SELECT *, row_number() OVER (ORDER BY issued_at NULLS FIRST, update_id) AS update_no
    FROM (SELECT DISTINCT ON (update_id) * FROM deliveries)
),

-- The lookup.
country_codes AS (
    SELECT regexp_replace(lower(country), '[[:space:]]', '', 'g') AS country,
           nullif(regexp_replace(continent, '[''[:space:]]', '', 'g'), '') AS code
    FROM countries
    WHERE country IS NOT NULL
),
homes AS (
    SELECT country AS nationality, min(code) AS home,
           if(min(code) IN ('SA', 'NA'), 'America', min(code)) AS continent_group
    FROM country_codes
    GROUP BY country
),

-- The roster after the salary merge.
changes AS (
    SELECT (player_name, age, nationality, score, club, market_value) AS merge_key,
           player_name, age, nationality, score, club, market_value,
           arg_max(salary, update_no) FILTER (salary IS NOT NULL) AS new_salary,
           arg_max(update_id, update_no) FILTER (salary IS NOT NULL) AS update_id
    FROM updates
    GROUP BY ALL
),
keyed_roster AS (
    SELECT *, (player_name, age, nationality, score, club, market_value) AS merge_key FROM roster
),
merged AS (
    SELECT r.row_id, r.player_name, r.age, r.nationality, r.score, r.club, r.market_value,
           coalesce(c.new_salary, r.salary) AS salary, r.salary AS own_salary, c.update_id
    FROM keyed_roster r LEFT JOIN changes c ON r.merge_key IS NOT DISTINCT FROM c.merge_key
    UNION ALL
    SELECT NULL, player_name, age, nationality, score, club, market_value, new_salary, NULL, update_id
    FROM changes c ANTI JOIN keyed_roster r ON r.merge_key IS NOT DISTINCT FROM c.merge_key
),

-- Players who changed club between the two rosters.
moves AS (
    SELECT was.club AS left_club, now.club AS joined_club, coalesce(now.worth, 0) AS worth
    FROM (SELECT player_name, nationality, min(club) AS club
          FROM roster GROUP BY ALL HAVING count(DISTINCT club) = 1) was
    JOIN (SELECT player_name, nationality, min(club) AS club, max(market_value) AS worth
          FROM revised GROUP BY ALL HAVING count(DISTINCT club) = 1) now
        USING (player_name, nationality)
    WHERE was.club <> now.club
)
