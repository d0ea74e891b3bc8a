WITH d AS (SELECT DISTINCT ON (log_id) * FROM joblog WHERE machine IS NOT NULL AND start_time IS NOT NULL),
fm AS (SELECT avg(coalesce(maintenance_time, 0)) AS fleet_mean FROM d),
r AS (
  SELECT machine, coalesce(maintenance_time, 0) AS m, eff(running_time, job_duration) AS e,
         row_number() OVER (PARTITION BY machine ORDER BY start_time DESC, log_id DESC) AS rn
  FROM d
), p AS (
  SELECT machine, avg(m) FILTER (WHERE rn <= 7) AS predicted_maintenance, avg(e) AS recent_efficiency
  FROM r WHERE rn <= 10 GROUP BY machine
)
SELECT machine, predicted_maintenance,
       CASE WHEN predicted_maintenance > 2 * fleet_mean THEN 'HIGH'
            WHEN predicted_maintenance > fleet_mean THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       fleet_mean, recent_efficiency
FROM p, fm
