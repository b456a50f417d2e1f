SELECT topic_partition, topic_offset, msg_key,
       msg_value->>'start' AS start, msg_value->>'end' AS "end", msg_value->>'district' AS district,
       coalesce((msg_value->>'fbiCrimes')::BIGINT, 0) AS fbiCrimes,
       coalesce((msg_value->>'totalCrimes')::BIGINT, 0) AS totalCrimes,
       coalesce((msg_value->>'percentage')::DOUBLE, 0) AS percentage
FROM result_messages
WHERE topic = 'alerts-out' AND msg_value IS NOT NULL AND json_valid(msg_value)
  AND json_type(msg_value::JSON) = 'OBJECT'
