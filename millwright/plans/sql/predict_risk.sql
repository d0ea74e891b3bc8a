SELECT machine_id, avg(m) FILTER (WHERE rn <= 7)::DOUBLE AS predicted_maintenance_time,
       band(avg(m) FILTER (WHERE rn <= 7)) AS risk_level,
       100.0 * max(e) FILTER (WHERE rn = 1) AS recent_efficiency
FROM newest_jobs() WHERE rn <= 7 GROUP BY machine_id
