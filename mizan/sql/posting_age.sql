-- Posting time parsed on its own (three accepted shapes) and whole days to 2026-07-01 UTC.
WITH l AS (
  SELECT DISTINCT ON (landing_seq) landing_seq,
         regexp_replace(job_posted_at_datetime_utc, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS s
  FROM feed_flat
), p AS (
  SELECT landing_seq,
         CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}(( [0-9]{2}:[0-9]{2}:[0-9]{2})|(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?))?')
              THEN TRY_CAST(s AS TIMESTAMPTZ) END AS posted_at
  FROM l
)
SELECT landing_seq, posted_at,
       CASE WHEN posted_at IS NOT NULL THEN
         greatest(0, floor(epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00' - posted_at) / 86400000000.0))::INTEGER END AS days_since_posted
FROM p
