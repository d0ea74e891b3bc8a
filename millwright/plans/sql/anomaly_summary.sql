WITH f AS (SELECT machine_id, coalesce(maintenance_time, 0) AS m FROM job_records),
p AS (SELECT quantile_cont(m, 0.9) AS cut FROM f),
fl AS (SELECT machine_id, m > cut AS a FROM f, p),
t AS (SELECT count(*) FILTER (WHERE a)::BIGINT AS total_anomalies,
             100.0 * count(*) FILTER (WHERE a) / count(*) AS anomaly_rate_percent FROM fl),
g AS (SELECT machine_id, count(*) FILTER (WHERE a)::BIGINT AS anomaly_count FROM fl GROUP BY machine_id
      HAVING count(*) FILTER (WHERE a) > 0)
SELECT CAST(row_number() OVER (ORDER BY anomaly_count DESC, machine_id) AS INTEGER) AS rank,
       machine_id, anomaly_count, total_anomalies, anomaly_rate_percent
FROM g, t ORDER BY anomaly_count DESC, machine_id LIMIT 10
