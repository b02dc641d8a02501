-- Warehouse postings last fetched over four weeks before the run.
WITH landed AS (
  SELECT job_id, max(fetched_at) AS at
  FROM (SELECT job_id, fetched_at FROM feed_flat UNION ALL SELECT 'adzuna_' || id, fetched_at FROM feed_nested)
  GROUP BY job_id
), last AS (
  SELECT j.job_id, title, company, greatest(j.fetched_at, j.last_seen_at, landed.at) AS last_fetched_at
  FROM jobs j LEFT JOIN landed USING (job_id)
)
SELECT *, ((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(last_fetched_at)) // (7 * 86400 * 1000000::BIGINT))::INT AS weeks_unseen
FROM last WHERE epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(last_fetched_at) > 28 * 86400 * 1000000::BIGINT
