SELECT l.district, l.start, w.FBICrimes AS fbiCrimes, w.TotalCrimes AS totalCrimes,
       l.last_alert_percentage, w.FBICrimes::DOUBLE / w.TotalCrimes * 100 AS final_percentage
FROM (
  SELECT District AS district, strftime(make_timestamp(ws), '%Y-%m-%dT%H:%M:%SZ') AS start,
         arg_max(run_fbi::DOUBLE / run_total * 100, (ingest_time, topic_partition, topic_offset, run_total)) AS last_alert_percentage
  FROM @running_window_counts(event_time)@
  WHERE run_total > 0 AND run_fbi::DOUBLE / run_total * 100 > 40
  GROUP BY District, ws
) l
JOIN (SELECT District, strftime(window_start, '%Y-%m-%dT%H:%M:%SZ') AS start, FBICrimes, TotalCrimes
      FROM @window_stats@) w
  ON w.District = l.district AND w.start = l.start
WHERE NOT (w.TotalCrimes > 0 AND w.FBICrimes::DOUBLE / w.TotalCrimes * 100 > 40)
