-- Valid, or warning with a salary_outlier note.
SELECT job_id,
       CASE WHEN salary_aed_monthly > 0 AND (salary_aed_monthly < 2000 OR salary_aed_monthly > 200000) THEN 'warning' ELSE 'valid' END AS dq_status,
       CASE WHEN salary_aed_monthly > 0 AND (salary_aed_monthly < 2000 OR salary_aed_monthly > 200000) THEN 'salary_outlier' END AS dq_notes
FROM jobs
