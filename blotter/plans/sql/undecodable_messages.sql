SELECT topic, topic_partition, topic_offset, msg_key, msg_value
FROM result_messages
WHERE msg_value IS NOT NULL
  AND NOT (json_valid(msg_value) AND coalesce(json_type(try_cast(msg_value AS JSON)) = 'OBJECT', false))
