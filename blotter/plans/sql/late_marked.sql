-- Dated records with their window and whether an earlier record had already closed it.
SELECT *, coalesce(max(event_time) OVER (ORDER BY ingest_time, topic_partition, topic_offset
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   >= make_timestamp(ws + 604800000000), false) AS late
FROM (SELECT *, (floor(epoch_us(event_time) / 604800000000) * 604800000000)::BIGINT AS ws
      FROM @enriched@ WHERE event_time IS NOT NULL)
