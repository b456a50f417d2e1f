SELECT * FROM @share_alerts_ingest_time@
WHERE "end" <= (SELECT strftime(max(ingest_time), '%Y-%m-%dT%H:%M:%SZ') FROM @enriched@)
