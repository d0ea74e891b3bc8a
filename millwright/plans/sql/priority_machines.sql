WITH g AS (
  SELECT machine, coalesce(sum(maintenance_time), 0)::BIGINT AS total_maintenance,
         count(*) FILTER (WHERE maintenance_time > 0) / count(*) AS maintenance_frequency,
         avg(eff(running_time, job_duration)) AS avg_efficiency
  FROM joblog WHERE machine IS NOT NULL GROUP BY machine
)
SELECT CAST(row_number() OVER (ORDER BY total_maintenance DESC, machine) AS INTEGER) AS rank,
       machine, total_maintenance, maintenance_frequency, avg_efficiency
FROM g ORDER BY total_maintenance DESC, machine LIMIT 5
