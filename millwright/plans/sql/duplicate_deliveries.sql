SELECT 'joblog' AS source, log_id AS row_id, count(*)::BIGINT AS copies, CAST(NULL AS BIGINT) AS batch_no
FROM joblog GROUP BY log_id HAVING count(*) > 1
UNION ALL
SELECT 'joblog_export', line_id, count(*)::BIGINT, max(batch_no) FROM joblog_export GROUP BY line_id HAVING count(*) > 1
