WITH d AS (SELECT *, secs(start_time, fix_end(end_time)) AS dur FROM (SELECT DISTINCT ON (log_id) * FROM joblog))
SELECT log_id,
       greatest(coalesce(setup_time, 0) + coalesce(waiting_setup_time, 0) + coalesce(not_feeding_time, 0)
                + coalesce(adjustment_time, 0) + coalesce(dressing_time, 0) + coalesce(tooling_time, 0)
                + coalesce(engineering_time, 0) + coalesce(maintenance_time, 0) + coalesce(buy_in_time, 0)
                + coalesce(break_shift_change_time, 0) + coalesce(idle_time, 0), 0)::BIGINT AS total_downtime,
       dur AS job_duration,
       CASE WHEN dur > 0 THEN 100.0 * coalesce(running_time, 0) / dur WHEN dur IS NOT NULL THEN 0.0 END
         AS efficiency_percentage
FROM d
