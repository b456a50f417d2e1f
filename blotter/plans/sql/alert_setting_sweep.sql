WITH pairs AS (
  SELECT d.days, District, floor(epoch_us(event_time) / (86400000000 * d.days)) AS w,
         count(*) AS n, count_if(is_index) AS fbi
  FROM @enriched@, (SELECT unnest([1, 7, 14, 28]) AS days) d
  WHERE event_time IS NOT NULL GROUP BY ALL)
SELECT s.days::INT AS days, t.threshold::INT AS threshold, count(n)::BIGINT AS windows,
       count_if(fbi::DOUBLE / n * 100 > threshold)::BIGINT AS alerts,
       count(DISTINCT CASE WHEN fbi::DOUBLE / n * 100 > threshold THEN District END)::BIGINT AS districts,
       coalesce(sum(CASE WHEN fbi::DOUBLE / n * 100 > threshold THEN n END), 0)::BIGINT AS alert_reports
FROM (SELECT unnest([1, 7, 14, 28]) AS days) s CROSS JOIN (SELECT unnest([20, 30, 40, 50, 60]) AS threshold) t
LEFT JOIN pairs p ON p.days = s.days
GROUP BY s.days, t.threshold
