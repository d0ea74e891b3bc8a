SELECT 'equipment' AS source, machine_number AS source_key, lower(in_service) IN ('true', '1', 'yes', 'on') AS flag
FROM equipment
UNION ALL
SELECT 'employees', employee_id, lower(active) IN ('true', '1', 'yes', 'on') FROM employees
