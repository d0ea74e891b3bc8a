SELECT machine_id, id, job_number, start_time, maintenance_time, running_time, job_duration
FROM newest_jobs() WHERE rn = 1
