WITH d AS (SELECT DISTINCT ON (log_id) log_id, maintenance_time FROM joblog),
p AS (SELECT quantile_cont(maintenance_time, 0.8) AS p80 FROM d)
SELECT log_id, CAST(CASE WHEN maintenance_time > 0 THEN 1 ELSE 0 END AS INTEGER) AS has_maintenance,
       CAST(CASE WHEN maintenance_time > p80 THEN 1 ELSE 0 END AS INTEGER) AS high_maintenance, p80
FROM d, p
