-- Stored tags of known jobs, one per job and skill, with current job attributes.
WITH t AS (
  SELECT id, job_id, regexp_replace(skill, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS skill FROM job_skills
), l AS (
  SELECT term, arg_min(label, (priority, rule_id)) AS label FROM rule_terms WHERE vocabulary = 'skill' GROUP BY term
), r AS (
  SELECT min(id) AS id, job_id, coalesce(l.label, t.skill) AS skill
  FROM t LEFT JOIN l ON l.term = lower(t.skill) WHERE t.skill <> '' GROUP BY ALL
)
SELECT r.id, r.job_id, r.skill, j.title, j.company, j.emirate, j.sector, j.seniority_band, j.salary_aed_monthly, j.salary_source, j.posted_at
FROM r JOIN jobs j ON j.job_id = r.job_id
