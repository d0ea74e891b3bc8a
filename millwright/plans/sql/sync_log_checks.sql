SELECT id, 'counts_mismatch' AS issue, sync_id, status, start_time FROM sync_logs
WHERE records_processed IS NOT NULL AND records_inserted IS NOT NULL AND records_updated IS NOT NULL
  AND records_failed IS NOT NULL
  AND records_processed <> records_inserted + records_updated + records_failed
UNION ALL
SELECT id, 'stuck_running', sync_id, status, start_time FROM sync_logs
WHERE status = 'running' AND start_time < TIMESTAMP '2025-04-06 00:00:00'
UNION ALL
SELECT id, 'missing_end', sync_id, status, start_time FROM sync_logs WHERE status <> 'running' AND end_time IS NULL
