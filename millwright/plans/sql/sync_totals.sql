WITH t AS (SELECT * FROM sync_logs ORDER BY start_time DESC NULLS LAST, id LIMIT 20)
SELECT count(*)::BIGINT AS total_syncs, count(*) FILTER (WHERE status = 'completed')::BIGINT AS completed_syncs,
       coalesce(sum(records_processed), 0)::BIGINT AS total_records_processed,
       coalesce(sum(records_inserted), 0)::BIGINT AS total_records_inserted
FROM t
