SELECT Month, District, PrimaryDescription,
       count(*)::BIGINT AS TotalCrimes,
       count_if(Arrest)::BIGINT AS Arrests,
       count_if(Domestic)::BIGINT AS DomesticCrimes,
       count_if(is_index)::BIGINT AS FBICrimes,
       count_if(from_file)::BIGINT AS from_files
FROM (SELECT Month, District, PrimaryDescription, Arrest, Domestic, is_index, true AS from_file FROM @file_enriched@
      UNION ALL
      SELECT Month, District, PrimaryDescription, Arrest, Domestic, is_index, false FROM @enriched@
      WHERE msg_value NOT IN (SELECT line FROM @report_lines_in_order@))
GROUP BY ALL
