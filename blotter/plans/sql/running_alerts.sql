SELECT topic_partition, topic_offset,
       strftime(make_timestamp(ws), '%Y-%m-%dT%H:%M:%SZ') AS start,
       strftime(make_timestamp(ws + 604800000000), '%Y-%m-%dT%H:%M:%SZ') AS "end",
       District AS district, run_fbi::BIGINT AS fbiCrimes, run_total::BIGINT AS totalCrimes,
       run_fbi::DOUBLE / run_total * 100 AS percentage
FROM @running_window_counts(event_time)@
WHERE run_total > 0 AND run_fbi::DOUBLE / run_total * 100 > 40
