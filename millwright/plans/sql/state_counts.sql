SELECT state, count(*)::BIGINT AS job_count FROM joblog GROUP BY state ORDER BY job_count DESC, state NULLS LAST
