-- Canonical title by ordered rules, else the title with runs of letters title-cased, else Unknown.
WITH l AS (
  SELECT DISTINCT ON (landing_seq) landing_seq,
         regexp_replace(job_title, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS t
  FROM feed_flat
), m AS (
  SELECT l.landing_seq, r.label, r.priority
  FROM l JOIN rule_terms r ON r.vocabulary = 'title'
   AND CASE WHEN r.whole_word THEN regexp_matches(lower(coalesce(l.t, '')), '(^|[^\pL\pN])' || regexp_escape(r.term) || '($|[^\pL\pN])')
            ELSE contains(lower(coalesce(l.t, '')), r.term) END
), best AS (
  SELECT landing_seq, arg_min(label, priority) AS label FROM m GROUP BY landing_seq
)
SELECT l.landing_seq,
       coalesce(b.label,
         CASE WHEN coalesce(l.t, '') = '' THEN 'Unknown'
              ELSE array_to_string(list_transform(
                     regexp_extract_all(regexp_replace(l.t, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+', ' ', 'g'), '(\pL+|[^\pL]+)'),
                     lambda p: CASE WHEN regexp_matches(p, '^\pL') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') END) AS title_normalized
FROM l LEFT JOIN best b USING (landing_seq)
