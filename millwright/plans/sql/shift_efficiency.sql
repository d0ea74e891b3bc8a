WITH placed AS (
  SELECT j.*, s.shift_name FROM job_records j LEFT JOIN shift_calendar s
    ON s.machine_id = j.machine_id AND s.start_time <= j.start_time AND j.start_time < s.end_time
  QUALIFY row_number() OVER (PARTITION BY j.id ORDER BY s.start_time DESC, s.shift_id DESC) = 1)
SELECT machine_id, shift_name, count(*) AS jobs, sum(coalesce(running_time, 0))::BIGINT AS running_seconds,
       sum(coalesce(setup_time, 0) + coalesce(break_shift_change_time, 0))::BIGINT AS planned_downtime_seconds,
       sum(coalesce(waiting_setup_time, 0) + coalesce(not_feeding_time, 0) + coalesce(adjustment_time, 0) + coalesce(dressing_time, 0)
           + coalesce(tooling_time, 0) + coalesce(engineering_time, 0) + coalesce(maintenance_time, 0) + coalesce(buy_in_time, 0)
           + coalesce(idle_time, 0))::BIGINT AS unplanned_downtime_seconds,
       100 * avg(eff(coalesce(running_time, 0), job_duration)) AS efficiency_percent
FROM placed GROUP BY machine_id, shift_name
