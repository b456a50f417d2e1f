SELECT strftime(window_end - INTERVAL 7 DAY, '%Y-%m-%dT%H:%M:%SZ') AS start, strftime(window_end, '%Y-%m-%dT%H:%M:%SZ') AS "end",
       District AS district, fbi AS fbiCrimes, total AS totalCrimes,
       CASE WHEN total > 0 THEN fbi::DOUBLE / total * 100 END AS percentage,
       coalesce(fbi::DOUBLE / nullif(total, 0) * 100 > 40, false) AS alert, dropped, kept
FROM (
  SELECT District, window_end, count_if(NOT late)::BIGINT AS total, count_if(NOT late AND is_index)::BIGINT AS fbi,
         count_if(late)::BIGINT AS dropped, window_end > any_value(horizon) - INTERVAL 7 DAY AS kept
  FROM (
    SELECT *, coalesce(window_end <= max(event_time) OVER (
               ORDER BY ingest_time, topic_partition, topic_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 7 DAY, false) AS late,
           max(event_time) OVER () AS horizon
    FROM (SELECT *, make_timestamp((floor(epoch_us(event_time) / 604800000000) * 604800000000)::BIGINT + 604800000000) AS window_end
          FROM @enriched@ WHERE event_time IS NOT NULL))
  GROUP BY District, window_end)
