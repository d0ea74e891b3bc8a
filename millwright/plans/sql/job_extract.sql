SELECT machine AS machine_id, * EXCLUDE (machine) FROM joblog
