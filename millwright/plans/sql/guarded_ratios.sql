SELECT log_id,
       CASE WHEN job_duration > 0 THEN running_time / job_duration ELSE 0.0 END AS efficiency,
       CASE WHEN job_duration > 0 THEN setup_time / job_duration ELSE 0.0 END AS setup_ratio,
       CASE WHEN job_duration > 0 THEN idle_time / job_duration ELSE 0.0 END AS idle_ratio,
       (epoch_us(fix_end(end_time)) - epoch_us(start_time)) / 1000000 AS actual_duration
FROM (SELECT DISTINCT ON (log_id) * FROM joblog)
