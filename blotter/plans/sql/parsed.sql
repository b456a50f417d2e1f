-- Accepted topic records with their report fields.
SELECT topic_partition, topic_offset, msg_key, msg_value, ingest_time AT TIME ZONE 'UTC' AS ingest_time,
       f[1] AS ID, f[2] AS Date, f[3] AS IUCR,
       coalesce(lower(f[4]) = 'true', false) AS Arrest,
       coalesce(lower(f[5]) = 'true', false) AS Domestic,
       f[6] AS District
FROM (SELECT *, string_split(regexp_replace(msg_value, ',+$', ''), ',') AS f
      FROM report_messages WHERE msg_value IS NOT NULL)
WHERE len(f) >= 6
