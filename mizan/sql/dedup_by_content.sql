-- One posting per normalised (title, company, emirate): flat feed first, then the smallest job id.
WITH shaped AS (
  SELECT job_id, 'jsearch' AS source, 0 AS rk, landing_seq,
         coalesce(regexp_replace(job_title, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '') AS title,
         coalesce(regexp_replace(employer_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '') AS company,
         coalesce(regexp_replace(job_city, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '') AS city,
         job_description AS description
  FROM feed_flat
  UNION ALL
  SELECT 'adzuna_' || coalesce(id, ''), 'adzuna', 1, landing_seq,
         coalesce(regexp_replace(title, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), ''),
         coalesce(regexp_replace(company.display_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), ''),
         coalesce(location.display_name, ''),
         description
  FROM feed_nested
), by_id AS (
  SELECT * FROM shaped QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY rk, landing_seq) = 1
), titles AS (
  SELECT b.job_id, arg_min(r.label, r.priority) AS label
  FROM by_id b JOIN rule_terms r ON r.vocabulary = 'title'
   AND CASE WHEN r.whole_word THEN regexp_matches(lower(b.title), '(^|[^\pL\pN])' || regexp_escape(r.term) || '($|[^\pL\pN])')
            ELSE contains(lower(b.title), r.term) END
  GROUP BY b.job_id
), texts AS (
  SELECT job_id, lower(city) AS t, 'city' AS place FROM by_id
  UNION ALL SELECT job_id, lower(coalesce(description, '')), 'text' FROM by_id
), regions AS (
  SELECT x.job_id, arg_min(r.label, (CASE WHEN x.place = 'city' AND r.vocabulary = 'region' THEN 1 WHEN x.place = 'city' THEN 2
                                          WHEN r.vocabulary = 'region' THEN 3 ELSE 4 END, r.priority)) AS emirate
  FROM texts x JOIN rule_terms r ON r.vocabulary IN ('region', 'zone')
   AND CASE WHEN r.whole_word THEN regexp_matches(x.t, '(^|[^\pL\pN])' || regexp_escape(r.term) || '($|[^\pL\pN])')
            ELSE contains(x.t, r.term) END
  GROUP BY x.job_id
), keyed AS (
  SELECT b.job_id, b.source, b.rk,
         coalesce(t.label,
           CASE WHEN b.title = '' THEN 'Unknown'
                ELSE array_to_string(list_transform(
                       regexp_extract_all(regexp_replace(b.title, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+', ' ', 'g'), '(\pL+|[^\pL]+)'),
                       lambda p: CASE WHEN regexp_matches(p, '^\pL') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') END) AS title_normalized,
         b.company, coalesce(g.emirate, 'Dubai') AS emirate
  FROM by_id b LEFT JOIN titles t ON t.job_id IS NOT DISTINCT FROM b.job_id
               LEFT JOIN regions g ON g.job_id IS NOT DISTINCT FROM b.job_id
), k AS (
  SELECT *,
         lower(regexp_replace(title_normalized, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g')) AS k1,
         lower(regexp_replace(company, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g')) AS k2,
         lower(regexp_replace(emirate, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g')) AS k3
  FROM keyed
)
SELECT job_id, source, (count(*) OVER (PARTITION BY k1, k2, k3)) - 1 AS dropped_in_key
FROM k
QUALIFY row_number() OVER (PARTITION BY k1, k2, k3 ORDER BY rk, job_id NULLS FIRST) = 1
