SELECT id, machine_id, job_number, start_time, job_duration, running_time, setup_time, idle_time,
       maintenance_time, parts_produced, emp_id, eff(running_time, job_duration) AS efficiency
FROM job_records ORDER BY start_time DESC NULLS LAST, id
