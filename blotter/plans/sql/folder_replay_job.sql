SELECT f.file_path, f.loaded, f.skipped_line, coalesce(t.records, 0)::BIGINT AS records, t.first_offset, t.last_offset,
       coalesce(a.accepted, 0)::BIGINT AS accepted, coalesce(a.index_crimes, 0)::BIGINT AS index_crimes
FROM (SELECT file_path, loaded, CASE WHEN loaded THEN header END AS skipped_line
      FROM (SELECT file_path, regexp_full_match(file_path, 'incoming/part-[^/]*-[^/]*\.csv') AS loaded,
                   max(CASE WHEN line_no = 1 THEN line END) AS header
            FROM report_lines GROUP BY file_path)) f
LEFT JOIN (SELECT file_path, count(*) AS records, min(seq) - 1 AS first_offset, max(seq) - 1 AS last_offset
           FROM @report_lines_in_order@ GROUP BY file_path) t USING (file_path)
LEFT JOIN (SELECT file_path, count(*) AS accepted, count_if(is_index) AS index_crimes
           FROM @file_enriched@ GROUP BY file_path) a USING (file_path)
