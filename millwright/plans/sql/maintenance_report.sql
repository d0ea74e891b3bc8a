WITH d AS (SELECT DISTINCT ON (log_id) log_id, maintenance_time FROM joblog)
SELECT count(*)::BIGINT AS total_jobs, count(*) FILTER (WHERE maintenance_time > 0)::BIGINT AS maintenance_jobs,
       count(*) FILTER (WHERE maintenance_time > 0) / nullif(count(*), 0) AS maintenance_share,
       sum(maintenance_time)::BIGINT AS total_maintenance_seconds,
       avg(maintenance_time) AS avg_maintenance_per_job
FROM d
