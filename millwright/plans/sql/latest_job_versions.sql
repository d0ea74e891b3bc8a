SELECT job_number, machine_id, start_time, max(log_id) AS log_id, arg_max(state, log_id) AS state,
       count(*)::BIGINT AS versions
FROM accepted_log() GROUP BY job_number, machine_id, start_time
