WITH dated AS (SELECT * FROM @enriched@ WHERE Month <> 'UNKNOWN'),
totals AS (SELECT District, Month, count(*)::BIGINT AS total FROM dated GROUP BY District, Month),
counts AS (SELECT District, Month, PrimaryDescription, count(*)::BIGINT AS reports
           FROM dated GROUP BY District, Month, PrimaryDescription),
shares AS (
  SELECT c.*, c.reports::DOUBLE / t.total * 100 AS share,
         strftime(CAST(strptime(c.Month || '-01', '%Y-%m-%d') AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS prev
  FROM counts c JOIN totals t ON t.District = c.District AND t.Month = c.Month
)
SELECT s.District, s.Month, s.PrimaryDescription, s.reports, s.share,
       CASE WHEN pt.total IS NOT NULL THEN coalesce(pc.reports, 0)::DOUBLE / pt.total * 100 END AS previous_share,
       s.share - CASE WHEN pt.total IS NOT NULL THEN coalesce(pc.reports, 0)::DOUBLE / pt.total * 100 END
         AS share_change
FROM shares s
LEFT JOIN totals pt ON pt.District = s.District AND pt.Month = s.prev
LEFT JOIN counts pc ON pc.District = s.District AND pc.Month = s.prev
                   AND pc.PrimaryDescription IS NOT DISTINCT FROM s.PrimaryDescription
