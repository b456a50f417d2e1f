-- The clean lookup: padded code, highest line_no wins.
SELECT code, primary_description, secondary_description, index_code
FROM (
  SELECT CASE WHEN length(code) < 4 THEN '0' || code ELSE code END AS code,
         primary_description, secondary_description, index_code,
         row_number() OVER (PARTITION BY CASE WHEN length(code) < 4 THEN '0' || code ELSE code END
                            ORDER BY line_no DESC) AS rn
  FROM offence_codes
) WHERE rn = 1
