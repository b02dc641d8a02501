-- A load stopped after staging and rerun: the merged postings and their rows in the run's staging.
WITH v AS (
  SELECT * FROM feed_flat
  WHERE coalesce(regexp_replace(job_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '') <> ''
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY landing_seq DESC) = 1
), p AS (
  SELECT job_id,
         coalesce(regexp_replace(job_title, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '') AS title,
         coalesce(regexp_replace(employer_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '') AS company,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(job_min_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(regexp_replace(job_min_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END, 0) AS lo,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(job_max_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(regexp_replace(job_max_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END, 0) AS hi,
         CASE WHEN coalesce(upper(job_salary_currency), '') = '' THEN 'USD' ELSE upper(job_salary_currency) END AS cur
  FROM v
), r AS (
  SELECT upper(trim(currency)) AS cur, rate FROM fx_rates WHERE upper(trim(currency)) <> 'AED' UNION ALL SELECT 'AED', 1.0
), s AS (
  SELECT p.*, CASE WHEN r.rate IS NULL OR r.rate = 0 THEN NULL ELSE (CASE WHEN p.hi > 0 THEN (p.lo + p.hi) / 2 ELSE p.lo END) / r.rate END AS v0
  FROM p LEFT JOIN r USING (cur)
), b AS (
  SELECT job_id, title, company,
         CASE WHEN lo = 0 AND hi = 0 THEN 0.0
              WHEN (CASE WHEN v0 > 50000 THEN v0 / 12 ELSE v0 END) BETWEEN 1000 AND 250000
              THEN round_even(CASE WHEN v0 > 50000 THEN v0 / 12 ELSE v0 END, 0) ELSE 0.0 END AS salary
  FROM s
)
SELECT coalesce(j.job_id, b.job_id) AS job_id,
       CASE WHEN b.job_id IS NOT NULL THEN b.salary ELSE j.salary_aed_monthly END AS salary_aed_monthly,
       CASE WHEN b.job_id IS NOT NULL THEN 'run-2026-07-01' ELSE j.run_id END AS run_id,
       CASE WHEN b.job_id IS NOT NULL THEN 1 ELSE 0 END::BIGINT AS staging_rows
FROM jobs j FULL OUTER JOIN b ON j.job_id = b.job_id
