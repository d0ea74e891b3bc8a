WITH r AS (
  SELECT *, eff(running_time, job_duration) AS e
  FROM job_records WHERE start_time >= TIMESTAMP '2025-02-15 06:00:00'
)
SELECT CAST(start_time AS DATE) AS date, count(*)::BIGINT AS jobs_count,
       count(*) FILTER (WHERE maintenance_time > 0)::BIGINT AS maintenance_jobs,
       r2(100.0 * count(*) FILTER (WHERE maintenance_time > 0) / count(*)) AS maintenance_rate_percent,
       r2(sum(maintenance_time) / 3600) AS maintenance_hours,
       r2(100 * avg(e)) AS efficiency_percent
FROM r GROUP BY 1 ORDER BY 1 DESC
