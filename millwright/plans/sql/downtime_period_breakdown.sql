WITH g AS (
  SELECT machine_id, date_trunc('month', start_time) AS period_start, count(*)::BIGINT AS total_jobs,
         sum(coalesce(setup_time, 0) + coalesce(break_shift_change_time, 0))::BIGINT AS planned_seconds,
         sum(coalesce(waiting_setup_time, 0) + coalesce(not_feeding_time, 0) + coalesce(adjustment_time, 0)
             + coalesce(dressing_time, 0) + coalesce(tooling_time, 0) + coalesce(engineering_time, 0)
             + coalesce(maintenance_time, 0) + coalesce(buy_in_time, 0) + coalesce(idle_time, 0))::BIGINT
           AS unplanned_seconds
  FROM job_records GROUP BY 1, 2
)
SELECT *, 100.0 * planned_seconds / nullif(planned_seconds + unplanned_seconds, 0) AS planned_share_percent FROM g
