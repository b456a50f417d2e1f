SELECT e.topic_partition, e.topic_offset, a.start, e.District AS district, e.ID, e.IUCR,
       e.PrimaryDescription, e.is_index, e.event_time
FROM (SELECT *, strftime(make_timestamp((floor(epoch_us(event_time) / 604800000000) * 604800000000)::BIGINT),
                         '%Y-%m-%dT%H:%M:%SZ') AS start
      FROM @enriched@ WHERE event_time IS NOT NULL) e
JOIN @share_alerts@ a ON a.district = e.District AND a.start = e.start
