-- Landed rows that validation removes, with the reason.
WITH f AS (
  SELECT *, coalesce(regexp_replace(job_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '') = '' AS blank
  FROM feed_flat
)
SELECT landing_seq, job_id, 'null_job_id' AS reason FROM f WHERE blank
UNION ALL
SELECT landing_seq, job_id, 'duplicate_job_id' FROM (
  SELECT landing_seq, job_id, row_number() OVER (PARTITION BY job_id ORDER BY landing_seq DESC) AS rk FROM f WHERE NOT blank
) WHERE rk > 1
