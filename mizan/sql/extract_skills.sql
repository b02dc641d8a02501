-- All skill labels found in the description, distinct and sorted, with their count.
WITH l AS (
  SELECT DISTINCT ON (landing_seq) landing_seq, lower(coalesce(job_description, '')) AS t FROM feed_flat
), m AS (
  SELECT DISTINCT l.landing_seq, r.label
  FROM l JOIN rule_terms r ON r.vocabulary = 'skill'
   AND CASE WHEN r.whole_word THEN regexp_matches(l.t, '(^|[^\pL\pN])' || regexp_escape(r.term) || '($|[^\pL\pN])')
            ELSE contains(l.t, r.term) END
)
SELECT l.landing_seq,
       coalesce(list_sort(list(m.label) FILTER (WHERE m.label IS NOT NULL)), []::VARCHAR[]) AS skills,
       count(m.label)::INTEGER AS skills_count
FROM l LEFT JOIN m USING (landing_seq)
GROUP BY l.landing_seq
