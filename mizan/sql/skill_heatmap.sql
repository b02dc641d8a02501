-- Tag counts and pay per job, skill, emirate, sector and band.
SELECT job_id, skill, emirate, sector, seniority_band, count(*) AS count,
       round(avg(CASE WHEN salary_aed_monthly > 0 THEN salary_aed_monthly::DECIMAL(28,6) END), 0)::DOUBLE AS avg_salary_aed
FROM job_skills WHERE skill IS NOT NULL AND skill <> ''
GROUP BY ALL
