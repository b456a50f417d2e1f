SELECT Month, PrimaryDescription, count(*)::BIGINT AS TotalCrimes, count_if(Arrest)::BIGINT AS Arrests,
       count_if(Arrest)::BIGINT::DOUBLE / count(*)::BIGINT * 100 AS arrest_percentage
FROM @enriched@ GROUP BY Month, PrimaryDescription
