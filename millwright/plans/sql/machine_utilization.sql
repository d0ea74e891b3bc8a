WITH g AS (
  SELECT machine, count(*)::BIGINT AS total_jobs,
         count(*) FILTER (WHERE state = 'CLOSED')::BIGINT AS completed_jobs,
         avg(CASE WHEN state = 'CLOSED' THEN secs(start_time, fix_end(end_time)) END) AS a
  FROM joblog WHERE machine IS NOT NULL GROUP BY machine
)
SELECT machine, total_jobs, completed_jobs, completed_jobs / total_jobs AS completion_rate,
       coalesce(a, 0.0) AS avg_duration_seconds
FROM g ORDER BY total_jobs DESC, machine LIMIT 20
