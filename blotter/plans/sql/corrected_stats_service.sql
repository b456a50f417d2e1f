SELECT Month, District, PrimaryDescription,
       count_if(latest)::BIGINT AS TotalCrimes,
       count_if(latest AND Arrest)::BIGINT AS Arrests,
       count_if(latest AND Domestic)::BIGINT AS DomesticCrimes,
       count_if(latest AND is_index)::BIGINT AS FBICrimes,
       count_if(NOT latest)::BIGINT AS withdrawn
FROM (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY ingest_time DESC, topic_partition DESC, topic_offset DESC) = 1 AS latest
      FROM (SELECT DISTINCT ON (topic_partition, topic_offset) * FROM @enriched@))
GROUP BY ALL
