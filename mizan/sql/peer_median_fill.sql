-- First peer level: zero salaries filled with the rounded median of the group's positive salaries.
WITH j AS (
  SELECT job_id, title_normalized, emirate, seniority_band,
         CASE WHEN salary_aed_monthly IS NULL OR isnan(salary_aed_monthly) THEN 0.0 ELSE salary_aed_monthly END AS s
  FROM jobs
), med AS (
  SELECT title_normalized, emirate, seniority_band, round_even(median(s), 0) AS m
  FROM j WHERE s > 0 GROUP BY ALL
)
SELECT j.job_id,
       CASE WHEN j.s > 0 THEN j.s WHEN med.m IS NOT NULL THEN med.m ELSE j.s END AS salary_aed_monthly,
       CASE WHEN j.s > 0 THEN 'reported' WHEN med.m IS NOT NULL THEN 'imputed_peer_L1' ELSE 'missing' END AS salary_source
FROM j LEFT JOIN med ON j.title_normalized = med.title_normalized AND j.emirate = med.emirate AND j.seniority_band = med.seniority_band
