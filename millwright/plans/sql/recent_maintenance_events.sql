WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id
                               ORDER BY start_time DESC, job_number ASC NULLS LAST, id) AS rn
  FROM job_records
  WHERE start_time >= TIMESTAMP '2025-02-15 06:00:00' AND maintenance_time > 0
)
SELECT machine_id, CAST(rn AS INTEGER) AS rank, id, start_time, job_number, parts_produced,
       r1(maintenance_time / 60) AS maintenance_minutes, r1(setup_time / 60) AS setup_minutes,
       r1(idle_time / 60) AS idle_minutes,
       CASE WHEN job_duration > 0 THEN r1(100 * running_time / job_duration) ELSE 0.0 END AS efficiency_percent
FROM r WHERE rn <= 10
