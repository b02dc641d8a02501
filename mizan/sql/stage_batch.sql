-- Staging rows of the run: one per validated job id.
SELECT job_id, 'run-2026-07-01' AS run_id, 'pending' AS dq_status, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS staging_loaded_at
FROM (SELECT DISTINCT job_id FROM feed_flat
      WHERE coalesce(regexp_replace(job_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '') <> '')
