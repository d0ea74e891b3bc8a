SELECT id, machine_id, start_time, job_duration, running_time, setup_time, idle_time, maintenance_time,
       parts_produced, efficiency
FROM service_rows()
