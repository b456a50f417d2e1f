SELECT strftime(window_start, '%Y-%m-%dT%H:%M:%SZ') AS start, strftime(window_end, '%Y-%m-%dT%H:%M:%SZ') AS "end",
       District AS district, FBICrimes AS fbiCrimes, TotalCrimes AS totalCrimes,
       FBICrimes::DOUBLE / TotalCrimes * 100 AS percentage
FROM @late_filtered_window_stats@
WHERE window_end <= (SELECT max(event_time) FROM @enriched@)
  AND TotalCrimes > 0 AND FBICrimes::DOUBLE / TotalCrimes * 100 > 40
