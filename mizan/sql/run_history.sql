-- Ledger rows newest first, preferring new-style columns.
SELECT id, coalesce(start_time, run_at) AS run_at, db_target, jobs_total,
       coalesce(rows_inserted, jobs_inserted) AS jobs_inserted, skill_tags,
       round(salary_coverage::DECIMAL(20,6), 1)::DOUBLE AS salary_coverage_pct,
       round(avg_completeness::DECIMAL(20,6), 1)::DOUBLE AS avg_completeness_score,
       status, notes, run_id, start_time, end_time, rows_inserted, rows_updated, error_message
FROM run_ledger
