-- Salary label from the normalised salary.
WITH l AS (
  SELECT DISTINCT ON (landing_seq) * FROM feed_flat
), p AS (
  SELECT landing_seq,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(job_min_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(regexp_replace(job_min_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END, 0) AS lo,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(job_max_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(regexp_replace(job_max_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END, 0) AS hi,
         CASE WHEN coalesce(upper(job_salary_currency), '') = '' THEN 'USD' ELSE upper(job_salary_currency) END AS cur
  FROM l
), r AS (
  SELECT upper(trim(currency)) AS cur, rate FROM fx_rates WHERE upper(trim(currency)) <> 'AED' UNION ALL SELECT 'AED', 1.0
), v AS (
  SELECT p.landing_seq, p.lo, p.hi,
         CASE WHEN r.rate IS NULL OR r.rate = 0 THEN NULL
              ELSE (CASE WHEN p.hi > 0 THEN (p.lo + p.hi) / 2 ELSE p.lo END) / r.rate END AS v0
  FROM p LEFT JOIN r USING (cur)
), w AS (
  SELECT landing_seq, lo, hi, CASE WHEN v0 > 50000 THEN v0 / 12 ELSE v0 END AS v FROM v
), s AS (
  SELECT landing_seq,
         CASE WHEN lo = 0 AND hi = 0 THEN 0.0 WHEN v IS NULL OR v < 1000 OR v > 250000 THEN 0.0 ELSE round_even(v, 0) END AS salary
  FROM w
)
SELECT landing_seq, salary AS salary_aed_monthly, CASE WHEN salary > 0 THEN 'reported' ELSE 'missing' END AS salary_source FROM s
