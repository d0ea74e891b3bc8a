WITH g AS (
  SELECT machine_id, avg(m) FILTER (WHERE rn <= 7)::DOUBLE AS p, max(e) FILTER (WHERE rn = 1) AS e1,
         avg(m) AS mean_seconds, max(m)::DOUBLE AS max_seconds,
         100.0 * count(*) FILTER (WHERE m > 0) / count(*) AS frequency_percent
  FROM newest_jobs() WHERE rn <= 100 GROUP BY machine_id
)
SELECT machine_id, p AS predicted_maintenance_seconds, band(p) AS priority,
       CAST(least(band_days(p), 30) AS INTEGER) AS days_until_maintenance,
       TIMESTAMP '2025-03-17 06:00:00' + to_days(CAST(least(band_days(p), 30) AS INTEGER)) AS next_maintenance_date,
       100.0 * e1 AS current_efficiency_percent, mean_seconds, max_seconds, frequency_percent
FROM g
