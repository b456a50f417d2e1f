SELECT * FROM (
  SELECT District, make_timestamp(ws) AS window_start, make_timestamp(ws + 604800000000) AS window_end,
         count_if(NOT late)::BIGINT AS TotalCrimes, count_if(NOT late AND Arrest)::BIGINT AS Arrests,
         count_if(NOT late AND Domestic)::BIGINT AS DomesticCrimes,
         count_if(NOT late AND is_index)::BIGINT AS FBICrimes, count_if(late)::BIGINT AS dropped_late
  FROM @late_marked@ GROUP BY District, ws
) WHERE TotalCrimes > 0
