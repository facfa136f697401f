SELECT file_id,
       coalesce(array_to_string([e FOR e IN expected IF NOT list_contains(found, e)], ','), '')
           AS missing_labels,
       (len(labels) - len(found))::INTEGER AS n_extra,
       found <> [e FOR e IN expected IF list_contains(found, e)] AS reordered,
       missing_labels = '' AND n_extra = 0 AND NOT reordered AS conforms
FROM (
    SELECT *,
           list_filter(labels, lambda label, i: list_contains(expected, label)
                                                AND list_position(labels, label) = i) AS found
    FROM (
        SELECT file_id, coalesce(labels, []) AS labels,
               ['name', 'age', 'nationality', 'overallscore', 'club', 'value', 'salary'] AS expected
        FROM roster_files LEFT JOIN first_lines USING (file_id)
        WHERE has_header
    )
)
