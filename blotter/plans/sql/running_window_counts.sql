-- Dated records with their district window's running counts in arrival order.
SELECT *, count(*) OVER w AS run_total, sum(is_index::INT) OVER w AS run_fbi
FROM (SELECT *, (floor(epoch_us(@arg@) / 604800000000) * 604800000000)::BIGINT AS ws
      FROM @enriched@ WHERE @arg@ IS NOT NULL)
WINDOW w AS (PARTITION BY District, ws ORDER BY ingest_time, topic_partition, topic_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
