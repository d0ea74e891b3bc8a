WITH g AS (SELECT machine, count(*)::BIGINT AS job_count FROM joblog WHERE machine IS NOT NULL GROUP BY machine)
SELECT CAST(row_number() OVER (ORDER BY job_count DESC, machine) AS INTEGER) AS rank, machine, job_count
FROM g ORDER BY job_count DESC, machine LIMIT 3
