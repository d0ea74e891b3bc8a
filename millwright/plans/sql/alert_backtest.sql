WITH dates AS (
  SELECT unnest(generate_series((SELECT min(start_time)::DATE FROM job_records), (SELECT max(start_time)::DATE + 7 FROM job_records), INTERVAL 1 DAY)) AS d),
weeks AS (
  SELECT d, machine_id,
         count(*) FILTER (start_time < d) AS past, count(*) FILTER (start_time >= d) AS next,
         avg(coalesce(maintenance_time, 0)) FILTER (start_time < d) > 3600
           OR avg(eff(coalesce(running_time, 0), job_duration)) FILTER (start_time < d) < 0.7 AS alert,
         avg(coalesce(maintenance_time, 0)) FILTER (start_time >= d) > 3600
           OR avg(eff(coalesce(running_time, 0), job_duration)) FILTER (start_time >= d) < 0.7 AS bad
  FROM dates JOIN job_records ON start_time >= d - INTERVAL 7 DAY AND start_time < d + INTERVAL 7 DAY GROUP BY ALL)
SELECT d::DATE AS date, count(*) AS judged, count(*) FILTER (alert) AS alerted, count(*) FILTER (alert AND bad) AS confirmed,
       count(*) FILTER (NOT alert AND bad) AS missed,
       count(*) FILTER (alert AND bad) / nullif(count(*) FILTER (alert), 0) AS alert_precision,
       count(*) FILTER (alert AND bad) / nullif(count(*) FILTER (bad), 0) AS alert_recall
FROM weeks WHERE past >= 3 AND next >= 3 GROUP BY d
