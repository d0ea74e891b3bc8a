SELECT machine_id, CAST(start_time AS DATE) AS date, count(*)::BIGINT AS total_jobs,
       sum(coalesce(running_time, 0))::BIGINT AS running_seconds,
       sum(greatest(coalesce(setup_time, 0) + coalesce(waiting_setup_time, 0) + coalesce(not_feeding_time, 0)
           + coalesce(adjustment_time, 0) + coalesce(dressing_time, 0) + coalesce(tooling_time, 0)
           + coalesce(engineering_time, 0) + coalesce(maintenance_time, 0) + coalesce(buy_in_time, 0)
           + coalesce(break_shift_change_time, 0) + coalesce(idle_time, 0), 0))::BIGINT AS downtime_seconds,
       sum(coalesce(maintenance_time, 0))::BIGINT AS maintenance_seconds,
       count(*) FILTER (WHERE maintenance_time > 0)::BIGINT AS maintenance_jobs,
       sum(coalesce(parts_produced, 0))::BIGINT AS parts_produced,
       r2(100 * avg(eff(coalesce(running_time, 0), job_duration))) AS efficiency_percent
FROM job_records GROUP BY 1, 2
