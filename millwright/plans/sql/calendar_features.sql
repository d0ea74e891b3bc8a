SELECT id, CAST(hour(start_time) AS INTEGER) AS hour, CAST(isodow(start_time) - 1 AS INTEGER) AS day_of_week,
       CAST(month(start_time) AS INTEGER) AS month
FROM job_records
