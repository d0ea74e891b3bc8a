SELECT machine, count(maintenance_time)::BIGINT AS maintenance_count,
       sum(maintenance_time)::BIGINT AS maintenance_sum,
       r2(avg(maintenance_time)) AS maintenance_mean, r2(stddev_samp(maintenance_time)) AS maintenance_std,
       sum(job_duration)::BIGINT AS job_duration_sum,
       r2(avg(eff(running_time, job_duration))) AS efficiency_mean,
       count(*) FILTER (WHERE maintenance_time > 0)::BIGINT AS maintenance_jobs,
       sum(parts_produced)::BIGINT AS parts_produced_sum,
       count(*) FILTER (WHERE maintenance_time > 0) / nullif(count(maintenance_time), 0) AS maintenance_frequency,
       sum(maintenance_time) / nullif(sum(job_duration), 0) AS maintenance_intensity
FROM joblog WHERE machine IS NOT NULL GROUP BY machine
