SELECT id, ratio1(setup_time, job_duration) AS setup_ratio, ratio1(idle_time, job_duration) AS idle_ratio,
       ratio1(maintenance_time, job_duration) AS maintenance_ratio
FROM service_rows()
