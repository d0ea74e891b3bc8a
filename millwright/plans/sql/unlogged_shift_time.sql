WITH jobs AS (
  SELECT machine_id, start_time AS a, coalesce(end_time, TIMESTAMP '2025-03-17 06:00:00') AS b FROM job_records
  WHERE coalesce(end_time, TIMESTAMP '2025-03-17 06:00:00') > start_time),
reach AS (SELECT *, max(b) OVER (PARTITION BY machine_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r FROM jobs),
parts AS (SELECT machine_id, greatest(a, coalesce(r, a)) AS a, b FROM reach WHERE r IS NULL OR b > r),
shifts AS (SELECT * FROM shift_calendar WHERE start_time < end_time AND end_time <= TIMESTAMP '2025-03-17 06:00:00'),
logged AS (
  SELECT s.shift_id, sum(epoch_us(least(p.b, s.end_time)) - epoch_us(greatest(p.a, s.start_time)))::BIGINT // 1000000 AS n
  FROM shifts s JOIN parts p ON p.machine_id = s.machine_id AND p.a < s.end_time AND p.b > s.start_time GROUP BY 1)
SELECT shift_id, machine_id, shift_name, start_time,
       (epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS shift_seconds, coalesce(n, 0) AS logged_seconds,
       (epoch_us(end_time) - epoch_us(start_time)) // 1000000 - coalesce(n, 0) AS unlogged_seconds
FROM shifts LEFT JOIN logged USING (shift_id)
