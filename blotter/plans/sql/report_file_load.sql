SELECT file_path, line_no, seq,
       (CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END)::VARCHAR AS msg_key,
       line AS msg_value
FROM (
  SELECT *, list_reduce(
           list_prepend(0::BIGINT, list_transform(list_filter(string_split(line, ''), lambda c: c <> ''), lambda c: unicode(c)::BIGINT)),
           lambda acc, cp: CASE WHEN cp < 65536 THEN (acc * 31 + cp) % 4294967296
                             ELSE (((acc * 31 + 55296 + ((cp - 65536) >> 10)) % 4294967296) * 31
                                   + 56320 + ((cp - 65536) & 1023)) % 4294967296 END) AS h
  FROM @report_lines_in_order@
)
