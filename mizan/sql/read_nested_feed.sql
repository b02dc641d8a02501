-- Landed nested-feed rows with their structs flattened.
SELECT landing_seq, id, title, company.display_name AS company_name, location.display_name AS city,
       location.area AS area, category.label AS category, salary_min, salary_max, created
FROM feed_nested
