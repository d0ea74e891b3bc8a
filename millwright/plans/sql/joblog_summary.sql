SELECT count(*)::BIGINT AS total_jobs, min(start_time) AS earliest_job, max(start_time) AS latest_job,
       coalesce(sum(parts_produced), 0)::BIGINT AS total_parts_produced,
       coalesce(avg(job_duration), 0.0) AS average_job_duration,
       coalesce(avg(setup_time), 0.0) AS average_setup_time
FROM joblog
