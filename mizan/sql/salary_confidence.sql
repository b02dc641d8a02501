-- Imputed flag and confidence from the salary source label.
SELECT job_id,
       coalesce(salary_source <> 'reported', true) AS salary_imputed_flag,
       CASE salary_source WHEN 'reported' THEN 100.0 WHEN 'imputed_peer_L1' THEN 90.0 WHEN 'imputed_peer_L2' THEN 80.0
            WHEN 'imputed_peer_L3' THEN 70.0 WHEN 'imputed_peer_L4' THEN 60.0 WHEN 'imputed_benchmark' THEN 55.0
            WHEN 'imputed_model' THEN 75.0 WHEN 'imputed_model_override' THEN 70.0 WHEN 'imputed_unknown' THEN 40.0
            WHEN 'missing' THEN 0.0 ELSE 40.0 END AS confidence_score
FROM jobs
