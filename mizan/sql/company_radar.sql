-- Top employer groups by open roles with pay, active weeks, rating and roles per active week.
WITH g AS (
  SELECT company, emirate, sector, company_size_band, is_mnc, company_hq_country,
         count(*) AS open_roles,
         round(avg(CASE WHEN salary_aed_monthly > 0 THEN salary_aed_monthly::DECIMAL(28,6) END), 0)::DOUBLE AS avg_salary_aed,
         count(DISTINCT date_trunc('week', posted_at)) AS active_weeks,
         round(avg(glassdoor_rating::DECIMAL(28,6)), 1)::DOUBLE AS avg_glassdoor_rating
  FROM jobs WHERE company IS NOT NULL AND company <> ''
  GROUP BY ALL
)
SELECT *, CASE WHEN active_weeks > 0 THEN round(open_roles::DECIMAL(20,0) / active_weeks::DECIMAL(20,0), 1)::DOUBLE END AS hiring_intensity
FROM g
ORDER BY open_roles DESC, company NULLS FIRST, emirate NULLS FIRST, sector NULLS FIRST,
         company_size_band NULLS FIRST, is_mnc NULLS FIRST, company_hq_country NULLS FIRST
LIMIT 100
