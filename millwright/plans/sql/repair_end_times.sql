SELECT DISTINCT ON (log_id) log_id, fix_end(end_time) AS end_time FROM joblog
