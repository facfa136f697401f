SELECT file_id, line_no, defect AS reason, n_fields, line_text
FROM data_lines
WHERE defect IS NOT NULL
