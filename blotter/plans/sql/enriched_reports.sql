SELECT topic_partition, topic_offset, ID, IUCR, Arrest, Domestic, District,
       PrimaryDescription, is_index, event_time, Month
FROM @enriched@
