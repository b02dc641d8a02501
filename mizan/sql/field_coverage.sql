-- Percent of postings passing each of ten usefulness tests.
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE title IS NOT NULL AND title <> '') AS f_title,
  count(*) FILTER (WHERE company IS NOT NULL AND company <> '') AS f_company,
  count(*) FILTER (WHERE emirate IS NOT NULL) AS f_emirate,
  count(*) FILTER (WHERE sector IS NOT NULL AND sector <> 'Other') AS f_sector,
  count(*) FILTER (WHERE salary_aed_monthly > 0) AS f_salary,
  count(*) FILTER (WHERE salary_source = 'reported') AS f_reported,
  count(*) FILTER (WHERE seniority_band IS NOT NULL AND seniority_band <> 'Mid-Level') AS f_band,
  count(*) FILTER (WHERE company_size_band IS NOT NULL AND company_size_band <> 'Unknown') AS f_size,
  count(*) FILTER (WHERE posted_at IS NOT NULL) AS f_posted,
  count(*) FILTER (WHERE skills_count >= 1) AS f_skills
  FROM jobs)
SELECT field, round(100.0 * v / nullif(n, 0), 1)::DOUBLE AS pct_filled FROM (
  SELECT 'title' AS field, f_title AS v, n FROM t UNION ALL
  SELECT 'company', f_company, n FROM t UNION ALL
  SELECT 'emirate', f_emirate, n FROM t UNION ALL
  SELECT 'sector', f_sector, n FROM t UNION ALL
  SELECT 'salary_aed_monthly', f_salary, n FROM t UNION ALL
  SELECT 'salary_reported', f_reported, n FROM t UNION ALL
  SELECT 'seniority_band', f_band, n FROM t UNION ALL
  SELECT 'company_size_band', f_size, n FROM t UNION ALL
  SELECT 'posted_at', f_posted, n FROM t UNION ALL
  SELECT 'skills_count >= 1', f_skills, n FROM t)
