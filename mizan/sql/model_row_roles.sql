-- Training rows, prediction targets and whether the model step runs.
WITH r AS (
  SELECT job_id,
         CASE WHEN salary_source = 'reported' AND salary_aed_monthly BETWEEN 2000 AND 200000 THEN 'train'
              WHEN salary_aed_monthly IS NULL OR salary_aed_monthly = 0 THEN 'target' ELSE 'none' END AS role
  FROM jobs
)
SELECT job_id, role,
       (count(*) FILTER (WHERE role = 'train') OVER () >= 30 AND count(*) FILTER (WHERE role = 'target') OVER () > 0) AS runs
FROM r
