WITH stats AS (
  SELECT *, count(*) OVER (PARTITION BY msg_key) - 1 AS replaced FROM result_messages WHERE topic = 'stats-out'
  QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY ingest_time DESC, topic_partition DESC, topic_offset DESC) = 1
), alerts AS (
  SELECT *, count(*) OVER (PARTITION BY msg_value->>'district', msg_value->>'start') - 1 AS replaced
  FROM result_messages
  WHERE topic = 'alerts-out' AND CASE WHEN json_valid(msg_value) THEN json_type(msg_value::JSON) = 'OBJECT'
        AND msg_value->>'district' IS NOT NULL AND msg_value->>'start' IS NOT NULL ELSE false END
  QUALIFY row_number() OVER (PARTITION BY msg_value->>'district', msg_value->>'start'
                             ORDER BY ingest_time DESC, topic_partition DESC, topic_offset DESC) = 1
)
SELECT topic, topic_partition, topic_offset, msg_key, msg_value, ingest_time AT TIME ZONE 'UTC' AS ingest_time, replaced
FROM (SELECT * FROM stats WHERE CASE WHEN json_valid(msg_value) THEN json_type(msg_value::JSON) = 'OBJECT' ELSE false END
      UNION ALL SELECT * FROM alerts)
