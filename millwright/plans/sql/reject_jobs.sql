SELECT log_id,
       CASE WHEN clean_machine(machine) IS NULL THEN 'no_machine_id'
            WHEN start_time IS NULL THEN 'no_start_time' ELSE 'no_state' END AS reject_reason,
       machine, state
FROM (SELECT DISTINCT ON (log_id) * FROM joblog)
WHERE clean_machine(machine) IS NULL OR start_time IS NULL OR norm_state(state) IS NULL
