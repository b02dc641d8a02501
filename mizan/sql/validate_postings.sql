-- Last landing per non-blank job id, with typed fields.
WITH k AS (
  SELECT * FROM feed_flat
  WHERE coalesce(regexp_replace(job_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '') <> ''
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY landing_seq DESC) = 1
), t AS (
  SELECT *, regexp_replace(job_posted_at_datetime_utc, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS ps,
            regexp_replace(job_min_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS ms
  FROM k
)
SELECT job_id, landing_seq, coalesce(job_is_remote, false) AS remote,
       CASE WHEN regexp_full_match(ps, '[0-9]{4}-[0-9]{2}-[0-9]{2}(( [0-9]{2}:[0-9]{2}:[0-9]{2})|(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?))?')
            THEN TRY_CAST(ps AS TIMESTAMPTZ) END AS posted_at,
       coalesce(CASE WHEN regexp_full_match(ms, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(ms AS DOUBLE) END, 0.0) AS salary_min_num
FROM t
