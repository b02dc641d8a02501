-- One row per job id over both feeds: flat feed first, then landing order.
SELECT job_id, source, landing_seq FROM (
  SELECT job_id, 'jsearch' AS source, landing_seq, 0 AS rk FROM feed_flat
  UNION ALL
  SELECT 'adzuna_' || coalesce(id, ''), 'adzuna', landing_seq, 1 FROM feed_nested)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY rk, landing_seq) = 1
