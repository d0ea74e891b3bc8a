WITH jobs AS (SELECT * FROM job_records WHERE start_time <= TIMESTAMP '2025-03-17 06:00:00'),
services AS (SELECT DISTINCT machine_id, start_time AS t FROM jobs WHERE maintenance_time > 3600),
begins AS (SELECT machine_id, min(start_time) AS t FROM jobs GROUP BY 1 UNION SELECT * FROM services),
intervals AS (
  SELECT machine_id, t, lead(t) OVER (PARTITION BY machine_id ORDER BY t) AS next FROM begins),
lengths AS (
  SELECT *, epoch_us(coalesce(next, TIMESTAMP '2025-03-17 06:00:00')) - epoch_us(t) AS u FROM intervals),
steps AS (
  SELECT a.u, 1 - count(*) FILTER (b.u = a.u AND b.next IS NOT NULL) / count(*) AS factor
  FROM (SELECT DISTINCT u FROM lengths WHERE next IS NOT NULL) a JOIN lengths b ON b.u >= a.u GROUP BY 1),
curve AS (SELECT u, product(factor) OVER (ORDER BY u) AS s FROM steps),
now AS (
  SELECT machine_id, t, u AS e, coalesce((SELECT min(s) FROM curve WHERE curve.u <= l.u), 1) AS s,
         coalesce((SELECT min(s) FROM curve WHERE curve.u <= l.u + 604800000000), 1) AS later,
         (SELECT max(u) FROM lengths) >= u + 604800000000 AS known
  FROM lengths l WHERE next IS NULL)
SELECT machine_id, (SELECT max(t) FROM services s WHERE s.machine_id = now.machine_id) AS last_service, e // 1000000 AS elapsed_seconds,
       CASE WHEN known THEN 1 - later / s END AS chance_7_days,
       t + to_microseconds((SELECT min(u) FROM curve WHERE curve.s <= now.s / 2 + 1e-9)) AS median_service
FROM now
