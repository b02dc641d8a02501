-- First sector rule (smallest priority) found in trimmed title + ' ' + description, else Other.
WITH l AS (
  SELECT DISTINCT ON (landing_seq) landing_seq,
         lower(coalesce(regexp_replace(job_title, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '')
               || ' ' || coalesce(job_description, '')) AS t
  FROM feed_flat
), m AS (
  SELECT l.landing_seq, r.label, r.priority
  FROM l JOIN rule_terms r ON r.vocabulary = 'sector'
   AND CASE WHEN r.whole_word THEN regexp_matches(l.t, '(^|[^\pL\pN])' || regexp_escape(r.term) || '($|[^\pL\pN])')
            ELSE contains(l.t, r.term) END
)
SELECT l.landing_seq, coalesce(arg_min(m.label, m.priority), 'Other') AS sector
FROM l LEFT JOIN m USING (landing_seq)
GROUP BY l.landing_seq
