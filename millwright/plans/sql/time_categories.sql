SELECT DISTINCT ON (line_id) line_id, coalesce(parse_dur(run_time), 0) AS running_time,
       coalesce(parse_dur(setuptime), 0) AS setup_time, coalesce(parse_dur(waitingsetuptime), 0) AS waiting_setup_time,
       coalesce(parse_dur(notfeedingtime), 0) AS not_feeding_time,
       coalesce(parse_dur(adjustmenttime), 0) AS adjustment_time, coalesce(parse_dur(dressingtime), 0) AS dressing_time,
       coalesce(parse_dur(toolingtime), 0) AS tooling_time, coalesce(parse_dur(engineeringtime), 0) AS engineering_time,
       coalesce(parse_dur(maintenancetime), 0) AS maintenance_time, coalesce(parse_dur(buyintime), 0) AS buy_in_time,
       coalesce(parse_dur(breakshiftchangetime), 0) AS break_shift_change_time,
       coalesce(parse_dur(idletime), 0) AS idle_time
FROM joblog_export
