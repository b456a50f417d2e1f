-- The lookup of a naive loader: split on every comma, keep four-field lines.
SELECT code, primary_description, secondary_description, index_code
FROM (
  SELECT CASE WHEN length(f[1]) < 4 THEN '0' || f[1] ELSE f[1] END AS code,
         f[2] AS primary_description, f[3] AS secondary_description, f[4] AS index_code,
         row_number() OVER (PARTITION BY CASE WHEN length(f[1]) < 4 THEN '0' || f[1] ELSE f[1] END
                            ORDER BY line_no DESC) AS rn
  FROM (SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM offence_codes)
  WHERE len(f) = 4
) WHERE rn = 1
