-- Emirate from the city, then the description, by region and zone rules, with provenance.
WITH l AS (
  SELECT DISTINCT ON (landing_seq) landing_seq,
         lower(coalesce(regexp_replace(job_city, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '')) AS city,
         lower(coalesce(job_description, '')) AS txt
  FROM feed_flat
), texts AS (
  SELECT landing_seq, city AS t, 'city' AS place FROM l UNION ALL SELECT landing_seq, txt, 'text' FROM l
), m AS (
  SELECT x.landing_seq,
         CASE WHEN x.place = 'city' AND r.vocabulary = 'region' THEN 1
              WHEN x.place = 'city' THEN 2
              WHEN r.vocabulary = 'region' THEN 3 ELSE 4 END AS step,
         r.priority, r.label
  FROM texts x JOIN rule_terms r ON r.vocabulary IN ('region', 'zone')
   AND CASE WHEN r.whole_word THEN regexp_matches(x.t, '(^|[^\pL\pN])' || regexp_escape(r.term) || '($|[^\pL\pN])')
            ELSE contains(x.t, r.term) END
), best AS (
  SELECT landing_seq, arg_min(label, (step, priority)) AS emirate, min(step) AS step FROM m GROUP BY landing_seq
)
SELECT l.landing_seq, coalesce(b.emirate, 'Dubai') AS emirate,
       CASE b.step WHEN 1 THEN 'city_field' WHEN 2 THEN 'freezone' WHEN 3 THEN 'description'
                   WHEN 4 THEN 'description_freezone' ELSE 'fallback_default' END AS emirate_source
FROM l LEFT JOIN best b USING (landing_seq)
