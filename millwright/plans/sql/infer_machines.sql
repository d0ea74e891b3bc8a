WITH j AS (SELECT DISTINCT clean_machine(machine) AS machine_id FROM joblog
           WHERE start_time IS NOT NULL AND state IS NOT NULL),
k AS (SELECT clean_machine(machine_number) AS machine_id FROM equipment)
SELECT machine_id, machine_id AS name, CAST(NULL AS VARCHAR) AS type, CAST(NULL AS VARCHAR) AS location,
       true AS is_active
FROM j WHERE machine_id IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM k WHERE machine_id IS NOT NULL)
