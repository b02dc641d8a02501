-- Mean and interpolated quartiles of plausible salaries per group of at least two.
SELECT title_normalized, emirate, sector, seniority_band, salary_source,
       round(avg(salary_aed_monthly::DECIMAL(28,6)), 0)::DOUBLE AS avg_salary_aed,
       round_even(quantile_cont(salary_aed_monthly, 0.25), 0) AS p25_aed,
       round_even(quantile_cont(salary_aed_monthly, 0.5), 0) AS median_aed,
       round_even(quantile_cont(salary_aed_monthly, 0.75), 0) AS p75_aed,
       count(*) AS sample_size,
       round(100.0 * count(*) FILTER (WHERE salary_source = 'reported') / count(*), 0)::DOUBLE AS pct_reported
FROM jobs
WHERE salary_aed_monthly BETWEEN 2000 AND 200000
GROUP BY ALL
HAVING count(*) >= 2
