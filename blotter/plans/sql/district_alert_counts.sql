SELECT district, count(*)::BIGINT AS alert_windows, min(start) AS first_start, max(start) AS last_start,
       max(percentage) AS max_percentage
FROM @share_alerts@ GROUP BY district
