SELECT District, make_timestamp(ws) AS window_start, make_timestamp(ws + 604800000000) AS window_end,
       count(*)::BIGINT AS TotalCrimes, count_if(Arrest)::BIGINT AS Arrests,
       count_if(Domestic)::BIGINT AS DomesticCrimes, count_if(is_index)::BIGINT AS FBICrimes
FROM (SELECT *, (floor(epoch_us(event_time) / 604800000000) * 604800000000)::BIGINT AS ws
      FROM @file_enriched@ WHERE event_time IS NOT NULL)
GROUP BY District, ws
