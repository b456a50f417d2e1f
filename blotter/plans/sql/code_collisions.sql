SELECT code, count(*)::BIGINT AS lines, max(line_no) AS winning_line,
       arg_max(primary_description, line_no) AS primary_description,
       arg_max(index_code, line_no) AS index_code
FROM (SELECT CASE WHEN length(code) < 4 THEN '0' || code ELSE code END AS code,
             line_no, primary_description, index_code FROM offence_codes)
GROUP BY code HAVING count(*) >= 2
