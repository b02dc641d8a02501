-- Salary labels made to agree with salary values.
SELECT job_id,
       CASE WHEN salary_aed_monthly IS NULL OR isnan(salary_aed_monthly) OR salary_aed_monthly <= 0 THEN 'missing'
            WHEN salary_source = 'missing' THEN 'imputed_unknown' ELSE salary_source END AS salary_source
FROM jobs
