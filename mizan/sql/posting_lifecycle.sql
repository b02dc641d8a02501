-- Each flat-feed posting across landings.
WITH p AS (
  SELECT landing_seq, job_id, search_query, fetched_at,
         CASE WHEN regexp_full_match(regexp_replace(job_min_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(job_min_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END AS lo0,
         CASE WHEN regexp_full_match(regexp_replace(job_max_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(job_max_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END AS hi0,
         CASE WHEN coalesce(upper(job_salary_currency), '') = '' THEN 'USD' ELSE upper(job_salary_currency) END AS cur
  FROM feed_flat
  WHERE coalesce(regexp_replace(job_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '') <> ''
), r AS (
  SELECT upper(trim(currency)) AS cur, rate FROM fx_rates WHERE upper(trim(currency)) <> 'AED' UNION ALL SELECT 'AED', 1.0
), v AS (
  SELECT p.*, coalesce(lo0, 0) AS lo, coalesce(hi0, 0) AS hi, r.rate FROM p LEFT JOIN r USING (cur)
), w AS (
  SELECT *, CASE WHEN rate IS NULL OR rate = 0 THEN NULL ELSE (CASE WHEN hi > 0 THEN (lo + hi) / 2 ELSE lo END) / rate END AS v0 FROM v
), s AS (
  SELECT *, CASE WHEN lo = 0 AND hi = 0 THEN 0.0
                 WHEN (CASE WHEN v0 > 50000 THEN v0 / 12 ELSE v0 END) IS NULL THEN 0.0
                 WHEN (CASE WHEN v0 > 50000 THEN v0 / 12 ELSE v0 END) NOT BETWEEN 1000 AND 250000 THEN 0.0
                 ELSE round_even(CASE WHEN v0 > 50000 THEN v0 / 12 ELSE v0 END, 0) END AS salary
  FROM w
)
SELECT s.job_id, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(DISTINCT landing_seq) AS landings, count(DISTINCT search_query) AS searches,
       count(DISTINCT salary) FILTER (WHERE salary > 0) AS salary_values,
       bool_or(j.job_id IS NOT NULL) AS in_warehouse
FROM s LEFT JOIN (SELECT DISTINCT job_id FROM jobs) j ON j.job_id = s.job_id
GROUP BY s.job_id
