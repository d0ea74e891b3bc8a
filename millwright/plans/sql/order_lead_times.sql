WITH jobs AS (SELECT * FROM job_records WHERE job_number <> 'None'),
gaps AS (
  SELECT *, greatest(0, epoch_us(start_time) - epoch_us(max(end_time) OVER (
           PARTITION BY job_number ORDER BY start_time, machine_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS wait FROM jobs),
orders AS (
  SELECT job_number, count(DISTINCT machine_id) AS machines, min(start_time) AS first_start, max(end_time) AS last_end,
         bool_and(coalesce(year(end_time) >= 1970 AND end_time >= start_time, false)) AS known,
         epoch_us(max(end_time)) - epoch_us(min(start_time)) AS lead, coalesce(sum(wait), 0)::BIGINT AS waited, coalesce(max(wait), 0)::BIGINT AS longest
  FROM gaps GROUP BY 1),
ended AS (
  SELECT job_number, machine_id FROM gaps WHERE wait > 0
  QUALIFY row_number() OVER (PARTITION BY job_number ORDER BY wait DESC, start_time, machine_id) = 1)
SELECT job_number, machines, first_start, CASE WHEN known THEN last_end END AS last_end,
       CASE WHEN known THEN lead // 1000000 END AS lead_seconds,
       CASE WHEN known THEN (lead - waited) // 1000000 END AS worked_seconds,
       CASE WHEN known THEN lead // 1000000 - (lead - waited) // 1000000 END AS waiting_seconds,
       CASE WHEN known THEN longest // 1000000 END AS longest_wait_seconds,
       CASE WHEN known THEN machine_id END AS waited_for
FROM orders LEFT JOIN ended USING (job_number)
