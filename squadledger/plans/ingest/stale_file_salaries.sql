FROM (
    SELECT l.file_id, l.line_no, player_name, nationality, f.landed_at, l.salary AS listed_salary,
           u.issued_at, u.update_id, u.salary
    FROM records l
    JOIN roster_files f USING (file_id)
    JOIN updates u USING (player_name, nationality)
    WHERE l.defect IS NULL AND l.salary IS NOT NULL
      AND u.salary IS NOT NULL AND u.issued_at <= f.landed_at
    QUALIFY u.update_no = max(u.update_no) OVER (PARTITION BY l.file_id, l.line_no)
)
WHERE listed_salary <> salary
