WITH r AS (
  SELECT *, eff(running_time, job_duration) AS e
  FROM job_records WHERE start_time >= TIMESTAMP '2025-02-15 06:00:00' AND emp_id IS NOT NULL
)
SELECT emp_id, count(*)::BIGINT AS total_jobs, count(DISTINCT machine_id)::BIGINT AS machines,
       sum(parts_produced)::BIGINT AS total_parts_produced, r2(100 * avg(e)) AS efficiency_percent,
       r2(avg(setup_time) / 60) AS avg_setup_minutes,
       r2(100.0 * count(*) FILTER (WHERE maintenance_time > 0) / count(*)) AS maintenance_rate_percent
FROM r GROUP BY emp_id
