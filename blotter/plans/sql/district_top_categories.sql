SELECT District, Month, rank, PrimaryDescription, TotalCrimes FROM (
  SELECT District, Month, PrimaryDescription, TotalCrimes,
         row_number() OVER (PARTITION BY District, Month
                            ORDER BY TotalCrimes DESC, PrimaryDescription ASC NULLS LAST)::BIGINT AS rank
  FROM (SELECT District, Month, PrimaryDescription, count(*)::BIGINT AS TotalCrimes
        FROM @enriched@ GROUP BY District, Month, PrimaryDescription)
) WHERE rank <= 3
