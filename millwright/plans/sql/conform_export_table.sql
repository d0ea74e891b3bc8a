SELECT DISTINCT ON (line_id) line_id, jobnumber AS job_number, machineid AS machine_id, partnumber AS part_number,
       status AS state, parse_ts(begin_time) AS start_time, parse_ts(finish_time) AS end_time,
       operatorname AS operator_name, parse_dur(run_time) AS running_time, parse_dur(setuptime) AS setup_time,
       parse_dur(idletime) AS idle_time
FROM joblog_export
