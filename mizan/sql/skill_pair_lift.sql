-- Skill pairs on at least five jobs, against what independent skills would give.
WITH tags AS (
  SELECT DISTINCT job_id, regexp_replace(skill, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS skill
  FROM job_skills WHERE job_id IS NOT NULL
), kept AS (SELECT * FROM tags WHERE skill <> ''
), per_skill AS (SELECT skill, count(*) AS jobs FROM kept GROUP BY skill
), pairs AS (
  SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS pair_jobs
  FROM kept a JOIN kept b ON a.job_id = b.job_id AND a.skill < b.skill
  GROUP BY ALL HAVING count(*) >= 5
)
SELECT skill_a, skill_b, x.jobs AS jobs_a, y.jobs AS jobs_b, pair_jobs,
       pair_jobs::DOUBLE * (SELECT count(DISTINCT job_id) FROM kept) / (x.jobs::DOUBLE * y.jobs) AS lift
FROM pairs JOIN per_skill x ON x.skill = skill_a JOIN per_skill y ON y.skill = skill_b
