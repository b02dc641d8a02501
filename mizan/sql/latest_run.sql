-- The most recent run of the ledger.
SELECT id, run_id, status, jobs_total, salary_coverage, avg_completeness,
       coalesce(rows_inserted, jobs_inserted) AS rows_inserted
FROM run_ledger
ORDER BY coalesce(start_time, run_at) DESC NULLS LAST, id DESC
LIMIT 1
