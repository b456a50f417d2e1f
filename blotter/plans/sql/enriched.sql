-- Accepted records with lookup category, index flag, event time and month.
SELECT p.*,
       CASE WHEN c.code IS NOT NULL THEN c.primary_description ELSE 'UNKNOWN' END AS PrimaryDescription,
       coalesce(c.index_code = 'I', false) AS is_index,
       c.code IS NOT NULL AS code_matched,
       t.event_time,
       CASE WHEN t.event_time IS NOT NULL THEN left(p.Date, 7) ELSE 'UNKNOWN' END AS Month
FROM @parsed@ p
LEFT JOIN @codes@ c ON p.IUCR = c.code
CROSS JOIN LATERAL (SELECT @event_time(p.Date)@ AS event_time) t
