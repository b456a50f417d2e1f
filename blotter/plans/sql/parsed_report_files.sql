SELECT file_path, line_no, seq, f[1] AS ID, f[2] AS Date, f[3] AS IUCR,
       coalesce(lower(f[4]) = 'true', false) AS Arrest,
       coalesce(lower(f[5]) = 'true', false) AS Domestic, f[6] AS District
FROM (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM @report_lines_in_order@)
WHERE len(f) >= 6
