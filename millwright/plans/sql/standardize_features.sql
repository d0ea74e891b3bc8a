WITH f AS (
  SELECT job_duration, setup_time, idle_time, parts_produced, efficiency, hour::DOUBLE AS hour,
         day_of_week::DOUBLE AS day_of_week, month::DOUBLE AS month, setup_ratio, idle_ratio,
         maintenance_time_ma7, efficiency_ma7, setup_time_ma7
  FROM service_frame()
), u AS (
  UNPIVOT f ON job_duration, setup_time, idle_time, parts_produced, efficiency, hour, day_of_week, month,
     setup_ratio, idle_ratio, maintenance_time_ma7, efficiency_ma7, setup_time_ma7
  INTO NAME feature VALUE v
)
SELECT feature, avg(v) AS mean, stddev_pop(v) AS std,
       CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale
FROM u GROUP BY feature
