-- Postings lacking title, company or emirate.
SELECT * FROM (
  SELECT 'null_title' AS check_name, 'warning' AS severity, 'title' AS field_name,
         count(*) FILTER (WHERE title IS NULL OR title = '') AS failed_rows FROM jobs
  UNION ALL SELECT 'null_company', 'warning', 'company', count(*) FILTER (WHERE company IS NULL OR company = '') FROM jobs
  UNION ALL SELECT 'null_emirate', 'warning', 'emirate', count(*) FILTER (WHERE emirate IS NULL) FROM jobs
) WHERE failed_rows > 0
