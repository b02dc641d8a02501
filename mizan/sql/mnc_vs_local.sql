-- Multinational against local employers per sector and emirate.
SELECT CASE WHEN is_mnc THEN 'MNC' ELSE 'Local / Regional' END AS company_type, sector, emirate,
       count(*) AS job_count,
       round(avg(CASE WHEN salary_aed_monthly > 0 THEN salary_aed_monthly::DECIMAL(28,6) END), 0)::DOUBLE AS avg_salary_aed,
       round(avg(skills_count::DECIMAL(28,6)), 1)::DOUBLE AS avg_skills_required
FROM jobs WHERE is_mnc IS NOT NULL
GROUP BY ALL
