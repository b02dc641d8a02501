-- Pay premium of jobs tagged with a skill over all plausible jobs, per sector and emirate.
WITH pj AS (
  SELECT job_id, salary_aed_monthly FROM jobs WHERE salary_aed_monthly BETWEEN 2000 AND 200000
), base AS (
  SELECT avg(salary_aed_monthly::DECIMAL(28,6)) AS b FROM pj
), g AS (
  SELECT s.skill, s.sector, s.emirate, count(*) AS job_count,
         round(avg(pj.salary_aed_monthly::DECIMAL(28,6)), 0) AS avg_salary_aed
  FROM job_skills s JOIN pj USING (job_id)
  GROUP BY ALL HAVING count(*) >= 3
)
SELECT skill, sector, emirate, avg_salary_aed::DOUBLE AS avg_salary_aed, job_count,
       round((avg_salary_aed - b) * 100 / b, 1)::DOUBLE AS salary_premium_pct
FROM g, base
