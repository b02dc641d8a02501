-- Salaries per source label before modelling.
SELECT salary_source, count(*) AS row_count,
       min(salary_aed_monthly) FILTER (WHERE salary_aed_monthly > 0) AS min_positive_salary,
       max(salary_aed_monthly) AS max_salary,
       count(*) FILTER (WHERE salary_aed_monthly IS NULL OR salary_aed_monthly = 0) AS zero_salary_rows
FROM jobs WHERE salary_source IS NOT NULL GROUP BY salary_source
