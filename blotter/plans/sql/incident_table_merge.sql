SELECT ID, topic_partition::BIGINT AS topic_partition, topic_offset, IUCR, Arrest, Domestic, District,
       PrimaryDescription, is_index, event_time, Month, versions
FROM (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY ingest_time DESC, topic_partition DESC, topic_offset DESC) AS rn,
             count(DISTINCT (topic_partition, topic_offset)) OVER (PARTITION BY ID) AS versions
      FROM @enriched@)
WHERE rn = 1
