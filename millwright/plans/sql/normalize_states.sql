SELECT raw_state, norm_state(raw_state) AS state
FROM (SELECT state AS raw_state FROM joblog UNION SELECT status FROM joblog_export)
WHERE raw_state IS NOT NULL
