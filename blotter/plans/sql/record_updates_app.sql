SELECT 'stats' AS output, topic_partition::BIGINT AS topic_partition, topic_offset, msg_key, msg_value
FROM @stats_changelog_messages@
UNION ALL
SELECT 'alerts', topic_partition::BIGINT, topic_offset, district,
       json_object('start', start, 'end', "end", 'district', district, 'fbiCrimes', fbiCrimes,
                   'totalCrimes', totalCrimes, 'percentage', percentage)::VARCHAR
FROM @running_alerts_ingest_time@
