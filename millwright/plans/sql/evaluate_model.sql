WITH f AS (SELECT maintenance_time AS y, maintenance_time_ma7 AS p FROM service_frame()),
s AS (SELECT count(*) AS n, avg(abs(y - p)) AS mae, sum((y - p) * (y - p)) AS sse, avg(y) AS mean FROM f),
t AS (SELECT sum((y - mean) * (y - mean)) AS sst FROM f, s)
SELECT mae, 1.0 - sse / nullif(sst, 0) AS r2, CAST(0 AS BIGINT) AS n_train, n::BIGINT AS n_test FROM s, t
