SELECT Month, count(*)::BIGINT AS reports,
       max(CASE WHEN rn = (n + 1) // 2 THEN lag END) AS p50_lag,
       max(CASE WHEN rn = (99 * n + 99) // 100 THEN lag END) AS p99_lag,
       max(lag) AS max_lag,
       count_if(lag > 604800)::BIGINT AS late_7d
FROM (
  SELECT Month, lag, row_number() OVER (PARTITION BY Month ORDER BY lag) AS rn,
         count(*) OVER (PARTITION BY Month) AS n
  FROM (SELECT Month, (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS lag
        FROM @enriched@ WHERE event_time IS NOT NULL)
) GROUP BY Month
