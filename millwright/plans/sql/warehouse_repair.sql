WITH clean AS (
  SELECT * REPLACE (nullif(job_number, 'None') AS job_number, nullif(part_number, 'None') AS part_number, nullif(emp_id, 'None') AS emp_id,
                    nullif(operator_name, 'None') AS operator_name, fix_end(end_time) AS end_time, secs(start_time, fix_end(end_time)) AS job_duration)
  FROM job_records),
created AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY job_number, machine_id, start_time ORDER BY created_at NULLS LAST, id) = 1),
updated AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY job_number, machine_id, start_time ORDER BY updated_at DESC NULLS LAST, id DESC) = 1)
SELECT u.* REPLACE (c.id AS id, c.created_at AS created_at, c.synced_at AS synced_at)
FROM updated u JOIN created c ON u.job_number IS NOT DISTINCT FROM c.job_number AND u.machine_id = c.machine_id AND u.start_time = c.start_time
