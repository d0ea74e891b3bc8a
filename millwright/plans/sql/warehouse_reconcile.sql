WITH source AS (SELECT * FROM accepted_log() QUALIFY row_number() OVER (PARTITION BY job_number, machine_id, start_time ORDER BY log_id DESC) = 1),
target AS (SELECT job_number, machine_id, start_time, count(*) AS n, any_value(id) AS id FROM job_records GROUP BY ALL),
both_sides AS (
  SELECT coalesce(s.job_number, t.job_number) AS job_number, coalesce(s.machine_id, t.machine_id) AS machine_id,
         coalesce(s.start_time, t.start_time) AS start_time, s.log_id, coalesce(t.n, 0) AS target_rows,
         (s.state, s.end_time, s.parts_produced, s.running_time, s.setup_time, s.waiting_setup_time, s.not_feeding_time, s.adjustment_time,
          s.dressing_time, s.tooling_time, s.engineering_time, s.maintenance_time, s.buy_in_time, s.break_shift_change_time, s.idle_time)
         IS DISTINCT FROM
         (j.state, j.end_time, j.parts_produced, j.running_time, j.setup_time, j.waiting_setup_time, j.not_feeding_time, j.adjustment_time,
          j.dressing_time, j.tooling_time, j.engineering_time, j.maintenance_time, j.buy_in_time, j.break_shift_change_time, j.idle_time) AS differs
  FROM source s FULL JOIN target t ON s.job_number IS NOT DISTINCT FROM t.job_number AND s.machine_id = t.machine_id AND s.start_time = t.start_time
  LEFT JOIN job_records j ON j.id = t.id)
SELECT job_number, machine_id, start_time,
       CASE WHEN target_rows = 0 THEN 'MISSING' WHEN log_id IS NULL THEN 'ORPHAN' WHEN target_rows > 1 THEN 'REPEATED' ELSE 'OUTDATED' END AS finding,
       log_id, target_rows
FROM both_sides WHERE target_rows <> 1 OR log_id IS NULL OR differs
