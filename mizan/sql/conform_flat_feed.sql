-- Flat feed to the common posting shape: one row per job id from its first landing.
WITH f AS (
  SELECT * FROM feed_flat QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY landing_seq) = 1
), c AS (
  SELECT job_id, landing_seq, job_description, job_posted_at_datetime_utc, job_is_remote,
         coalesce(regexp_replace(job_title, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '') AS title,
         coalesce(regexp_replace(employer_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '') AS company,
         coalesce(regexp_replace(job_city, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '') AS city,
         coalesce(regexp_replace(job_employment_type, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '') AS employment_type,
         regexp_replace(job_min_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS lo,
         regexp_replace(job_max_salary, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS hi,
         CASE WHEN coalesce(upper(job_salary_currency), '') = '' THEN 'USD' ELSE upper(job_salary_currency) END AS salary_currency
  FROM f
), texts AS (
  SELECT landing_seq, lower(city) AS t, 'city' AS place FROM c
  UNION ALL SELECT landing_seq, lower(coalesce(job_description, '')), 'text' FROM c
), m AS (
  SELECT x.landing_seq,
         CASE WHEN x.place = 'city' AND r.vocabulary = 'region' THEN 1 WHEN x.place = 'city' THEN 2
              WHEN r.vocabulary = 'region' THEN 3 ELSE 4 END AS step, r.priority, r.label
  FROM texts x JOIN rule_terms r ON r.vocabulary IN ('region', 'zone')
   AND CASE WHEN r.whole_word THEN regexp_matches(x.t, '(^|[^\pL\pN])' || regexp_escape(r.term) || '($|[^\pL\pN])')
            ELSE contains(x.t, r.term) END
), best AS (
  SELECT landing_seq, arg_min(label, (step, priority)) AS emirate, min(step) AS step FROM m GROUP BY landing_seq
)
SELECT c.job_id, 'jsearch' AS source, title, company, city, employment_type, coalesce(job_is_remote, false) AS remote,
       CASE WHEN regexp_full_match(lo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lo AS DOUBLE) END AS salary_min,
       CASE WHEN regexp_full_match(hi, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(hi AS DOUBLE) END AS salary_max,
       salary_currency, job_posted_at_datetime_utc AS posted_at,
       coalesce(b.emirate, 'Dubai') AS emirate,
       CASE b.step WHEN 1 THEN 'city_field' WHEN 2 THEN 'freezone' WHEN 3 THEN 'description'
                   WHEN 4 THEN 'description_freezone' ELSE 'fallback_default' END AS emirate_source,
       c.landing_seq
FROM c LEFT JOIN best b USING (landing_seq)
