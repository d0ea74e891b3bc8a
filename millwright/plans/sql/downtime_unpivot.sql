WITH u AS (
  UNPIVOT (SELECT log_id, job_duration, setup_time, waiting_setup_time, not_feeding_time, adjustment_time,
                  dressing_time, tooling_time, engineering_time, maintenance_time, buy_in_time,
                  break_shift_change_time, idle_time FROM accepted_log())
  ON setup_time, waiting_setup_time, not_feeding_time, adjustment_time, dressing_time, tooling_time,
     engineering_time, maintenance_time, buy_in_time, break_shift_change_time, idle_time
  INTO NAME downtime_type VALUE duration
)
SELECT log_id, downtime_type, duration::BIGINT AS duration,
       CASE WHEN job_duration > 0 THEN 100.0 * duration / job_duration ELSE 0.0 END AS percentage_of_job,
       downtime_type IN ('setup_time', 'break_shift_change_time') AS is_planned
FROM u WHERE duration > 0
