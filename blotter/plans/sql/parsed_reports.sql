SELECT topic_partition, topic_offset, ID, Date, IUCR, Arrest, Domestic, District FROM @parsed@
