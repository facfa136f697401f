SELECT file_id,
       '_c' || position AS column_name,
       CASE WHEN bool_and(regexp_full_match(fields[position + 1], '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(fields[position + 1], '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
            ELSE 'text' END AS inferred_type,
       count(fields[position + 1]) AS n_values
FROM (SELECT file_id, fields, unnest(range(width)) AS position FROM data_lines WHERE NOT has_header)
GROUP BY file_id, position
