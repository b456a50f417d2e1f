SELECT topic_partition, topic_offset, district AS msg_key,
       json_object('start', start, 'end', "end", 'district', district, 'fbiCrimes', fbiCrimes,
                   'totalCrimes', totalCrimes, 'percentage', percentage)::VARCHAR AS msg_value
FROM @running_alerts@
