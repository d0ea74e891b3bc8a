SELECT CAST(row_number() OVER (ORDER BY start_time DESC NULLS LAST, id) AS INTEGER) AS rank, *
FROM sync_logs ORDER BY start_time DESC NULLS LAST, id LIMIT 20
