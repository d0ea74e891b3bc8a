WITH per AS (
  SELECT machine_id, sum(maintenance_time)::BIGINT AS total_maintenance_time, count(*)::BIGINT AS total_jobs,
         count(*) FILTER (WHERE maintenance_time > 0) AS mj, avg(efficiency) AS ae
  FROM service_rows() GROUP BY machine_id
), fleet AS (
  SELECT count(*)::BIGINT AS total_machines_analyzed,
         count(*) FILTER (WHERE total_maintenance_time > 0)::BIGINT AS machines_with_maintenance
  FROM per
)
SELECT CAST(row_number() OVER (ORDER BY total_maintenance_time DESC, machine_id) AS INTEGER) AS rank,
       machine_id, total_maintenance_time, r2(100.0 * mj / total_jobs) AS maintenance_frequency,
       100 * r2(ae) AS average_efficiency, total_jobs, total_machines_analyzed, machines_with_maintenance
FROM per, fleet WHERE total_maintenance_time > 0
ORDER BY total_maintenance_time DESC, machine_id LIMIT 10
