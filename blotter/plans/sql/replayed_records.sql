SELECT topic_partition, topic_offset, count(*)::BIGINT AS copies, min(ingest_time AT TIME ZONE 'UTC') AS ingest_time
FROM report_messages GROUP BY topic_partition, topic_offset HAVING count(*) >= 2
