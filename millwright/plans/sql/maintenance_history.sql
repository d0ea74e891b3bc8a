SELECT machine_id, avg(m) AS mean_seconds, max(m)::DOUBLE AS max_seconds,
       100.0 * count(*) FILTER (WHERE m > 0) / count(*) AS frequency_percent, count(*)::BIGINT AS jobs_used
FROM newest_jobs() WHERE rn <= 100 GROUP BY machine_id
