SELECT topic_partition, topic_offset, msg_key,
       msg_value->>'Month' AS Month, msg_value->>'District' AS District,
       msg_value->>'PrimaryDescription' AS PrimaryDescription,
       coalesce((msg_value->>'TotalCrimes')::BIGINT, 0) AS TotalCrimes,
       coalesce((msg_value->>'Arrests')::BIGINT, 0) AS Arrests,
       coalesce((msg_value->>'DomesticCrimes')::BIGINT, 0) AS DomesticCrimes,
       coalesce((msg_value->>'FBICrimes')::BIGINT, 0) AS FBICrimes
FROM result_messages
WHERE topic = 'stats-out' AND msg_value IS NOT NULL AND json_valid(msg_value)
  AND json_type(msg_value::JSON) = 'OBJECT'
