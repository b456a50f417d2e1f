SELECT district, min(start) AS first_start, max(start) AS last_start, count(*)::BIGINT AS windows
FROM (
  SELECT district, start,
         w - row_number() OVER (PARTITION BY district ORDER BY w) AS run
  FROM (SELECT district, start,
               (floor(epoch(strptime(start, '%Y-%m-%dT%H:%M:%SZ')) / 604800))::BIGINT AS w
        FROM @share_alerts@)
) GROUP BY district, run
