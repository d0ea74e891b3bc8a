SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(*)::BIGINT AS job_count,
       avg(secs(start_time, fix_end(end_time))) AS avg_duration_seconds
FROM joblog WHERE start_time IS NOT NULL AND fix_end(end_time) IS NOT NULL GROUP BY 1
