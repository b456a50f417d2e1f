SELECT topic_partition, topic_offset,
       coalesce(Month, 'null') || '_' || coalesce(PrimaryDescription, 'null') || '_' || coalesce(District, 'null') AS msg_key,
       json_object('Month', Month, 'District', District, 'PrimaryDescription', PrimaryDescription,
                   'TotalCrimes', TotalCrimes, 'Arrests', Arrests, 'DomesticCrimes', DomesticCrimes,
                   'FBICrimes', FBICrimes)::VARCHAR AS msg_value
FROM @running_stats@
