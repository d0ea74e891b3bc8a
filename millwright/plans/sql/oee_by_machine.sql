WITH ideal AS (SELECT machine_id, part_number, arg_max(ideal_cycle_seconds, cycle_id) AS ideal FROM cycle_times GROUP BY ALL),
jobs AS (
  SELECT j.machine_id, j.start_time::DATE AS date, sum(coalesce(running_time, 0)) AS running, sum(coalesce(parts_produced, 0)) AS parts,
         sum(coalesce(parts_produced, 0) * ideal) AS ideal_seconds, sum(coalesce(running_time, 0)) FILTER (ideal IS NOT NULL) AS timed
  FROM job_records j LEFT JOIN ideal i ON i.machine_id = j.machine_id AND i.part_number = j.part_number GROUP BY ALL),
shifts AS (
  SELECT machine_id, start_time::DATE AS date, sum(planned_seconds) AS planned FROM shift_calendar
  WHERE start_time <= (SELECT max(start_time) FROM job_records) GROUP BY ALL),
scrap AS (SELECT machine_id, start_time::DATE AS date, sum(coalesce(parts_rejected, 0)) AS rejected FROM scrap_reports GROUP BY ALL),
factors AS (
  SELECT machine_id, date, coalesce(planned, 0)::BIGINT AS planned_seconds,
         CASE WHEN planned > 0 THEN coalesce(running, 0) / planned END AS availability,
         CASE WHEN timed > 0 THEN ideal_seconds / timed END AS performance,
         CASE WHEN parts > 0 THEN greatest(0, 1 - coalesce(rejected, 0) / parts) END AS quality
  FROM jobs FULL JOIN shifts USING (machine_id, date) LEFT JOIN scrap USING (machine_id, date))
SELECT *, availability * performance * quality AS oee FROM factors
