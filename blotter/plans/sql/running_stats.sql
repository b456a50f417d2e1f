SELECT topic_partition, topic_offset, Month, District, PrimaryDescription,
       (count(*) OVER w)::BIGINT AS TotalCrimes,
       (sum(Arrest::INT) OVER w)::BIGINT AS Arrests,
       (sum(Domestic::INT) OVER w)::BIGINT AS DomesticCrimes,
       (sum(is_index::INT) OVER w)::BIGINT AS FBICrimes
FROM @enriched@
WINDOW w AS (PARTITION BY Month, PrimaryDescription, District
             ORDER BY ingest_time, topic_partition, topic_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
