-- Seven usable-field points per landing, half a point for a defaulted region, as 0..100.
WITH l AS (
  SELECT DISTINCT ON (landing_seq) * FROM feed_flat
), lc AS (
  SELECT landing_seq, job_employment_type, employer_name,
         lower(coalesce(regexp_replace(job_city, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '')) AS city,
         lower(coalesce(job_description, '')) AS txt,
         regexp_replace(job_min_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS lo_s,
         regexp_replace(job_max_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS hi_s,
         CASE WHEN coalesce(upper(job_salary_currency), '') = '' THEN 'USD' ELSE upper(job_salary_currency) END AS cur,
         regexp_replace(job_posted_at_datetime_utc, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS ps
  FROM l
), region AS (
  SELECT landing_seq, min(step) AS step FROM (
    SELECT x.landing_seq, CASE WHEN x.place = 'city' AND r.vocabulary = 'region' THEN 1 WHEN x.place = 'city' THEN 2
                                WHEN r.vocabulary = 'region' THEN 3 ELSE 4 END AS step
    FROM (SELECT landing_seq, city AS t, 'city' AS place FROM lc UNION ALL SELECT landing_seq, txt, 'text' FROM lc) x
    JOIN rule_terms r ON r.vocabulary IN ('region', 'zone')
     AND CASE WHEN r.whole_word THEN regexp_matches(x.t, '(^|[^\pL\pN])' || regexp_escape(r.term) || '($|[^\pL\pN])')
              ELSE contains(x.t, r.term) END)
  GROUP BY landing_seq
), skills AS (
  SELECT DISTINCT lc.landing_seq
  FROM lc JOIN rule_terms r ON r.vocabulary = 'skill'
   AND CASE WHEN r.whole_word THEN regexp_matches(lc.txt, '(^|[^\pL\pN])' || regexp_escape(r.term) || '($|[^\pL\pN])')
            ELSE contains(lc.txt, r.term) END
), rates AS (
  SELECT upper(trim(currency)) AS cur, rate FROM fx_rates WHERE upper(trim(currency)) <> 'AED' UNION ALL SELECT 'AED', 1.0
), sal AS (
  SELECT landing_seq,
         coalesce(CASE WHEN regexp_full_match(lo_s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lo_s AS DOUBLE) END, 0) AS lo,
         coalesce(CASE WHEN regexp_full_match(hi_s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(hi_s AS DOUBLE) END, 0) AS hi,
         rate
  FROM lc LEFT JOIN rates USING (cur)
), sal2 AS (
  SELECT landing_seq, lo, hi,
         CASE WHEN rate IS NULL OR rate = 0 THEN NULL ELSE (CASE WHEN hi > 0 THEN (lo + hi) / 2 ELSE lo END) / rate END AS v0
  FROM sal
), sal3 AS (
  SELECT landing_seq,
         CASE WHEN lo = 0 AND hi = 0 THEN 0.0
              WHEN (CASE WHEN v0 > 50000 THEN v0 / 12 ELSE v0 END) BETWEEN 1000 AND 250000 THEN 1.0 ELSE 0.0 END AS has_salary
  FROM sal2
)
SELECT lc.landing_seq,
       round_even((has_salary
         + CASE WHEN region.step IS NULL THEN 0.5 ELSE 1 END
         + CASE WHEN coalesce(regexp_replace(job_employment_type, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '') <> '' THEN 1 ELSE 0 END
         + CASE WHEN coalesce(regexp_replace(employer_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '') <> '' THEN 1 ELSE 0 END
         + CASE WHEN regexp_full_match(ps, '[0-9]{4}-[0-9]{2}-[0-9]{2}(( [0-9]{2}:[0-9]{2}:[0-9]{2})|(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?))?')
                     AND TRY_CAST(ps AS TIMESTAMPTZ) IS NOT NULL THEN 1 ELSE 0 END
         + 1
         + CASE WHEN skills.landing_seq IS NOT NULL THEN 1 ELSE 0 END) * 100 / 7, 0)::INTEGER AS completeness_score
FROM lc JOIN sal3 USING (landing_seq) LEFT JOIN region USING (landing_seq) LEFT JOIN skills USING (landing_seq)
