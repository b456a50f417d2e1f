SELECT topic_partition::BIGINT AS topic_partition, topic_offset, CASE WHEN alerting THEN 'raised' ELSE 'cleared' END AS action,
       strftime(make_timestamp(ws), '%Y-%m-%dT%H:%M:%SZ') AS start,
       strftime(make_timestamp(ws + 604800000000), '%Y-%m-%dT%H:%M:%SZ') AS "end",
       District AS district, run_fbi::BIGINT AS fbiCrimes, run_total::BIGINT AS totalCrimes,
       run_fbi::DOUBLE / run_total * 100 AS percentage
FROM (SELECT *, run_fbi::DOUBLE / run_total * 100 > 40 AS alerting,
             coalesce(lag(run_fbi::DOUBLE / run_total * 100 > 40) OVER (PARTITION BY District, ws ORDER BY run_total), false) AS before
      FROM @running_window_counts(event_time)@)
WHERE alerting <> before
