-- Ledger rows on the current schema with the inserted count back-filled.
SELECT id, run_id, start_time, jobs_inserted, coalesce(rows_inserted, jobs_inserted, 0)::INTEGER AS rows_inserted,
       rows_updated, error_message
FROM run_ledger
