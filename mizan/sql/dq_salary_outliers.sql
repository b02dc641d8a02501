-- Positive salaries outside 2,000..200,000.
SELECT * FROM (
  SELECT 'salary_outlier' AS check_name, 'warning' AS severity, 'salary_aed_monthly' AS field_name,
         count(*) FILTER (WHERE salary_aed_monthly > 0 AND (salary_aed_monthly < 2000 OR salary_aed_monthly > 200000)) AS failed_rows
  FROM jobs
) WHERE failed_rows > 0
