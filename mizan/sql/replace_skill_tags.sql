-- Stored tags of jobs without incoming tags, plus the incoming tags of the validated batch.
WITH v AS (
  SELECT job_id, lower(coalesce(job_description, '')) AS t FROM feed_flat
  WHERE coalesce(regexp_replace(job_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '') <> ''
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY landing_seq DESC) = 1
), incoming AS (
  SELECT DISTINCT v.job_id, r.label AS skill
  FROM v JOIN rule_terms r ON r.vocabulary = 'skill'
   AND CASE WHEN r.whole_word THEN regexp_matches(v.t, '(^|[^\pL\pN])' || regexp_escape(r.term) || '($|[^\pL\pN])')
            ELSE contains(v.t, r.term) END
)
SELECT job_id, skill, 'kept' AS origin FROM job_skills WHERE job_id NOT IN (SELECT job_id FROM incoming WHERE job_id IS NOT NULL)
   OR job_id IS NULL
UNION ALL
SELECT job_id, skill, 'new' FROM incoming
