WITH f AS (SELECT coalesce(maintenance_time, 0) AS m FROM job_records)
SELECT count(*)::BIGINT AS total_jobs_analyzed, count(*) FILTER (WHERE m > 0)::BIGINT AS jobs_with_maintenance,
       CASE WHEN count(*) > 0 THEN floor(1000.0 * count(*) FILTER (WHERE m > 0) / count(*) + 0.5) / 10 ELSE 0.0 END
         AS maintenance_rate_percent,
       coalesce(sum(m), 0)::BIGINT AS total_maintenance_time_seconds,
       coalesce(CAST(trunc(avg(m) FILTER (WHERE m > 0)) AS BIGINT), 0) AS average_maintenance_time_seconds
FROM f
