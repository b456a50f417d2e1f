SELECT topic_partition, topic_offset, start, "end", district, fbiCrimes, totalCrimes, percentage
FROM (
  SELECT r.ingest_time, d.* FROM @decoded_alert_messages@ d
  JOIN result_messages r ON r.topic = 'alerts-out' AND r.topic_partition = d.topic_partition
                        AND r.topic_offset = d.topic_offset
  WHERE d.district IS NOT NULL AND d.start IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d.district, d.start
                             ORDER BY r.ingest_time DESC, d.topic_partition DESC, d.topic_offset DESC) = 1
)
