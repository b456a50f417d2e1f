SELECT District, count(*)::BIGINT AS TotalCrimes, count_if(Arrest)::BIGINT AS Arrests,
       count_if(Domestic)::BIGINT AS DomesticCrimes, count_if(is_index)::BIGINT AS FBICrimes
FROM @enriched@ GROUP BY District
