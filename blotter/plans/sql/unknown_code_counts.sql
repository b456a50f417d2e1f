SELECT IUCR, count(*)::BIGINT AS reports,
       min(CASE WHEN Month <> 'UNKNOWN' THEN Month END) AS first_month,
       max(CASE WHEN Month <> 'UNKNOWN' THEN Month END) AS last_month
FROM @enriched@ WHERE NOT code_matched GROUP BY IUCR
