-- Weekly dated postings and pay per emirate, sector and band, with a rolling four-row mean.
WITH weekly AS (
  SELECT date_trunc('week', posted_at) AS week_start, emirate, sector, seniority_band,
         count(*) AS jobs_posted,
         round(avg(CASE WHEN salary_aed_monthly > 0 THEN salary_aed_monthly::DECIMAL(28,6) END), 0)::DOUBLE AS avg_salary_aed
  FROM jobs WHERE posted_at IS NOT NULL
  GROUP BY ALL
)
SELECT week_start, emirate, sector, seniority_band, jobs_posted, avg_salary_aed,
       round(avg(jobs_posted::DECIMAL(20,0)) OVER (PARTITION BY emirate, sector ORDER BY week_start, seniority_band NULLS FIRST
                                     ROWS BETWEEN 3 PRECEDING AND CURRENT ROW), 0)::DOUBLE AS rolling_4w_avg
FROM weekly
