SELECT file_path, line_no, line, row_number() OVER (ORDER BY file_path, line_no)::BIGINT AS seq
FROM report_lines
WHERE regexp_full_match(file_path, 'incoming/part-[^/]*-[^/]*\.csv') AND line_no > 1
