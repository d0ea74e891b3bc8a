-- Shared DuckDB macros of the reference SQL: the same cleaning rules as the
-- Spark column expressions, written for DuckDB.
CREATE OR REPLACE MACRO strip_ws(s) AS regexp_replace(s, '^\s+|\s+$', '', 'g');
CREATE OR REPLACE MACRO clean_machine(s) AS
  nullif(strip_ws(replace(replace(strip_ws(s), 'Machine', ''), 'machine', '')), '');
CREATE OR REPLACE MACRO norm_state(s) AS
  CASE WHEN upper(strip_ws(s)) IN ('OPEN', 'START', 'STARTED', 'RUNNING', 'ACTIVE') THEN 'OPENED'
       WHEN upper(strip_ws(s)) IN ('CLOSE', 'COMPLETE', 'COMPLETED', 'FINISH', 'FINISHED') THEN 'CLOSED'
       ELSE upper(strip_ws(s)) END;
CREATE OR REPLACE MACRO fix_end(t) AS CASE WHEN year(t) >= 1970 THEN t END;
CREATE OR REPLACE MACRO secs(a, b) AS date_sub('second', a, b);
CREATE OR REPLACE MACRO eff(r, d) AS CASE WHEN d > 0 THEN r / d ELSE 0.0 END;
CREATE OR REPLACE MACRO r1(x) AS floor(x * 10 + 0.5) / 10;
CREATE OR REPLACE MACRO r2(x) AS floor(x * 100 + 0.5) / 100;
CREATE OR REPLACE MACRO trunc_num(s) AS
  CASE WHEN regexp_full_match(strip_ws(s), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(strip_ws(s) AS DOUBLE)) AS BIGINT) END;
CREATE OR REPLACE MACRO int_part(p) AS
  CASE WHEN regexp_full_match(p, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(strip_ws(p) AS BIGINT) END;
CREATE OR REPLACE MACRO parse_dur(s) AS
  CASE WHEN s IS NULL OR strip_ws(s) = '' THEN NULL
       WHEN regexp_full_match(s, '[0-9]+') THEN TRY_CAST(s AS BIGINT)
       WHEN contains(s, ':') THEN
         CASE len(string_split(s, ':'))
           WHEN 3 THEN int_part(string_split(s, ':')[1]) * 3600 + int_part(string_split(s, ':')[2]) * 60
                       + int_part(string_split(s, ':')[3])
           WHEN 2 THEN int_part(string_split(s, ':')[1]) * 60 + int_part(string_split(s, ':')[2]) END
       ELSE trunc_num(s) END;
CREATE OR REPLACE MACRO dt_re() AS
  '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.([0-9]{1,6}))?$';
CREATE OR REPLACE MACRO parse_ts(s) AS
  CASE WHEN regexp_matches(s, dt_re()) AND CAST(regexp_extract(s, dt_re(), 6) AS INTEGER) < 60
       THEN TRY_CAST(regexp_extract(s, dt_re(), 1) || '-' || lpad(regexp_extract(s, dt_re(), 2), 2, '0')
                     || '-' || lpad(regexp_extract(s, dt_re(), 3), 2, '0')
                     || ' ' || lpad(regexp_extract(s, dt_re(), 4), 2, '0')
                     || ':' || lpad(regexp_extract(s, dt_re(), 5), 2, '0')
                     || ':' || lpad(regexp_extract(s, dt_re(), 6), 2, '0')
                     || '.' || rpad(regexp_extract(s, dt_re(), 8), 6, '0') AS TIMESTAMP)
       WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
       THEN CAST(TRY_CAST(regexp_extract(s, '^([0-9]{4})', 1) || '-'
                          || lpad(regexp_extract(s, '^[0-9]{4}-([0-9]{1,2})', 1), 2, '0') || '-'
                          || lpad(regexp_extract(s, '-([0-9]{1,2})$', 1), 2, '0') AS DATE) AS TIMESTAMP) END;
CREATE OR REPLACE MACRO conformed_log() AS TABLE
  SELECT log_id, clean_machine(machine) AS machine_id, job_number, start_time, fix_end(end_time) AS end_time,
         norm_state(state) AS state, part_number, emp_id, operator_name, op_number,
         coalesce(parts_produced, 0) AS parts_produced, secs(start_time, fix_end(end_time)) AS job_duration,
         coalesce(running_time, 0) AS running_time, coalesce(setup_time, 0) AS setup_time,
         coalesce(waiting_setup_time, 0) AS waiting_setup_time, coalesce(not_feeding_time, 0) AS not_feeding_time,
         coalesce(adjustment_time, 0) AS adjustment_time, coalesce(dressing_time, 0) AS dressing_time,
         coalesce(tooling_time, 0) AS tooling_time, coalesce(engineering_time, 0) AS engineering_time,
         coalesce(maintenance_time, 0) AS maintenance_time, coalesce(buy_in_time, 0) AS buy_in_time,
         coalesce(break_shift_change_time, 0) AS break_shift_change_time, coalesce(idle_time, 0) AS idle_time
  FROM (SELECT DISTINCT ON (log_id) * FROM joblog);
CREATE OR REPLACE MACRO accepted_log() AS TABLE
  SELECT * FROM conformed_log() WHERE machine_id IS NOT NULL AND start_time IS NOT NULL AND state IS NOT NULL;
CREATE OR REPLACE MACRO service_rows() AS TABLE
  SELECT id, machine_id, job_number, start_time,
         coalesce(job_duration, 0)::DOUBLE AS job_duration, coalesce(running_time, 0)::DOUBLE AS running_time,
         coalesce(setup_time, 0)::DOUBLE AS setup_time, coalesce(idle_time, 0)::DOUBLE AS idle_time,
         coalesce(maintenance_time, 0)::DOUBLE AS maintenance_time,
         coalesce(parts_produced, 0)::DOUBLE AS parts_produced,
         eff(coalesce(running_time, 0)::DOUBLE, coalesce(job_duration, 0)::DOUBLE) AS efficiency
  FROM job_records;
CREATE OR REPLACE MACRO ratio1(v, d) AS CASE WHEN d + 1 = 0 THEN 0.0 ELSE v / (d + 1) END;
CREATE OR REPLACE MACRO service_frame() AS TABLE
  SELECT *, CAST(hour(start_time) AS INTEGER) AS hour, CAST(isodow(start_time) - 1 AS INTEGER) AS day_of_week,
         CAST(month(start_time) AS INTEGER) AS month,
         ratio1(setup_time, job_duration) AS setup_ratio, ratio1(idle_time, job_duration) AS idle_ratio,
         ratio1(maintenance_time, job_duration) AS maintenance_ratio,
         avg(maintenance_time) OVER w AS maintenance_time_ma7, avg(efficiency) OVER w AS efficiency_ma7,
         avg(setup_time) OVER w AS setup_time_ma7
  FROM service_rows()
  WINDOW w AS (PARTITION BY machine_id ORDER BY start_time, job_number NULLS FIRST, id
               ROWS BETWEEN 6 PRECEDING AND CURRENT ROW);
CREATE OR REPLACE MACRO newest_jobs() AS TABLE
  SELECT *, coalesce(maintenance_time, 0) AS m,
         eff(coalesce(running_time, 0)::DOUBLE, coalesce(job_duration, 0)::DOUBLE) AS e,
         row_number() OVER (PARTITION BY machine_id ORDER BY start_time DESC, job_number DESC NULLS LAST, id DESC) AS rn
  FROM job_records;
CREATE OR REPLACE MACRO band(p) AS CASE WHEN p > 3600 THEN 'HIGH' WHEN p > 1800 THEN 'MEDIUM' ELSE 'LOW' END;
CREATE OR REPLACE MACRO band_days(p) AS CASE WHEN p > 3600 THEN 7 WHEN p > 1800 THEN 14 ELSE 30 END;
