SELECT ID, count(*)::BIGINT AS occurrences, count(DISTINCT msg_value)::BIGINT AS distinct_values,
       min(ingest_time) AS first_ingest
FROM @parsed@ GROUP BY ID HAVING count(*) >= 2
