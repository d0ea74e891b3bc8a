WITH r AS (
  SELECT machine_id, maintenance_time, eff(running_time, job_duration) AS e
  FROM job_records WHERE start_time >= TIMESTAMP '2025-03-10 06:00:00'
), a AS (
  SELECT machine_id,
         CASE WHEN avg(maintenance_time) > 3600 AND avg(e) < 0.7 THEN 'CRITICAL'
              WHEN avg(maintenance_time) > 3600 THEN 'HIGH_MAINTENANCE'
              WHEN avg(e) < 0.7 THEN 'LOW_EFFICIENCY' END AS alert_level
  FROM r GROUP BY machine_id HAVING count(*) >= 3
), g AS (
  SELECT machine_id, avg(m) FILTER (WHERE rn <= 7)::DOUBLE AS p FROM newest_jobs() WHERE rn <= 7 GROUP BY machine_id
)
SELECT machine_id, alert_level, band(p) AS priority, CAST(band_days(p) AS INTEGER) AS days_until_maintenance,
       TIMESTAMP '2025-03-17 06:00:00' + to_days(CAST(band_days(p) AS INTEGER)) AS next_maintenance_date
FROM a JOIN g USING (machine_id) WHERE alert_level IS NOT NULL
