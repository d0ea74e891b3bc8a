WITH d AS (SELECT DISTINCT ON (log_id) log_id, start_time FROM joblog WHERE start_time IS NOT NULL),
m AS (
  SELECT *, max(start_time) OVER (ORDER BY log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM d
)
SELECT log_id, start_time, mark, secs(start_time, mark) AS lag_seconds FROM m WHERE start_time < mark
