WITH r AS (
  SELECT *, eff(running_time, job_duration) AS e
  FROM job_records WHERE start_time >= TIMESTAMP '2025-03-10 06:00:00'
), g AS (
  SELECT machine_id, count(*)::BIGINT AS recent_jobs, avg(maintenance_time) AS m, avg(e) AS e,
         sum(maintenance_time) AS s, max(start_time) AS last_job_time
  FROM r GROUP BY machine_id HAVING count(*) >= 3
), l AS (
  SELECT *,
         CASE WHEN m > 3600 AND e < 0.7 THEN 'CRITICAL' WHEN m > 3600 THEN 'HIGH_MAINTENANCE'
              WHEN e < 0.7 THEN 'LOW_EFFICIENCY' END AS alert_level,
         r1(m / 60) AS mins, r1(100 * e) AS effp
  FROM g
)
SELECT machine_id, alert_level,
       list_filter([CASE WHEN m > 3600 THEN printf('High maintenance time (%.1f min avg)', mins) END,
                    CASE WHEN e < 0.7 THEN printf('Low efficiency (%.1f%%)', effp) END],
                   lambda x: x IS NOT NULL) AS reasons,
       recent_jobs, mins AS avg_maintenance_minutes, effp AS efficiency_percent,
       r2(s / 3600) AS total_maintenance_hours, last_job_time
FROM l WHERE alert_level IS NOT NULL
ORDER BY CASE alert_level WHEN 'CRITICAL' THEN 0 WHEN 'HIGH_MAINTENANCE' THEN 1 ELSE 2 END, m DESC, machine_id
