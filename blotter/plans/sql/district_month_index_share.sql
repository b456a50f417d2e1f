SELECT Month, District, count(*)::BIGINT AS TotalCrimes, count_if(is_index)::BIGINT AS FBICrimes,
       count_if(is_index)::BIGINT::DOUBLE / count(*)::BIGINT * 100 AS percentage
FROM @enriched@ GROUP BY Month, District
