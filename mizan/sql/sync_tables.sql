-- Postings copied to an empty store under the sync run id.
SELECT job_id, title, company, salary_aed_monthly, salary_source, 'sync-2026-07-01' AS run_id
FROM jobs
WHERE coalesce(regexp_replace(job_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '') <> ''
