WITH u AS (
  UNPIVOT job_records
  ON setup_time, waiting_setup_time, not_feeding_time, adjustment_time, dressing_time, tooling_time,
     engineering_time, maintenance_time, buy_in_time, break_shift_change_time, idle_time
  INTO NAME downtime_type VALUE v
), g AS (
  SELECT machine_id, downtime_type, sum(v)::BIGINT AS total_seconds,
         count(*) FILTER (WHERE v > 0)::BIGINT AS jobs
  FROM u GROUP BY 1, 2
), t AS (SELECT machine_id, sum(total_seconds) AS tot FROM g GROUP BY 1)
SELECT g.machine_id, downtime_type, total_seconds, 100.0 * total_seconds / tot AS share_percent,
       downtime_type IN ('setup_time', 'break_shift_change_time') AS is_planned, jobs
FROM g JOIN t USING (machine_id) WHERE total_seconds > 0
