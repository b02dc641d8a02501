-- Counts and pay by sector, emirate, band and remote flag, with share of the sector and emirate.
WITH g AS (
  SELECT sector, emirate, seniority_band, remote, count(*) AS job_count,
         round(avg(CASE WHEN salary_aed_monthly > 0 THEN salary_aed_monthly::DECIMAL(28,6) END), 0)::DOUBLE AS avg_salary_aed
  FROM jobs GROUP BY ALL
)
SELECT *, round(100.0 * job_count::DECIMAL(38,6) / sum(job_count) OVER (PARTITION BY sector, emirate), 1)::DOUBLE AS pct_of_sector_emirate
FROM g
