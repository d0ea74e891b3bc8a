SELECT CAST(row_number() OVER (ORDER BY start_time DESC NULLS LAST, log_id DESC) AS INTEGER) AS rank, *
FROM joblog ORDER BY start_time DESC NULLS LAST, log_id DESC LIMIT 100
