WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY start_time DESC NULLS LAST, log_id DESC) AS rn
  FROM joblog WHERE emp_id IS NOT NULL AND emp_id <> ''
)
SELECT emp_id, operator_name, op_number, true AS is_active
FROM r WHERE rn = 1 AND emp_id NOT IN (SELECT employee_id FROM employees)
