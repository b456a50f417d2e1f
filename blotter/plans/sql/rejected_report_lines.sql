SELECT topic_partition, topic_offset, msg_value, reason FROM (
  SELECT topic_partition, topic_offset, msg_value,
         CASE WHEN msg_value IS NULL THEN 'null value'
              WHEN len(f) < 6 THEN 'short line'
              WHEN f[2] <> '' AND @event_time(f[2])@ IS NULL THEN 'bad date' END AS reason
  FROM (SELECT *, string_split(regexp_replace(msg_value, ',+$', ''), ',') AS f FROM report_messages)
) WHERE reason IS NOT NULL
