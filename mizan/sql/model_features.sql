-- Salary model features per posting.
SELECT job_id,
       CASE WHEN coalesce(sector, '') = '' THEN 'Unknown' ELSE sector END AS sector,
       CASE WHEN coalesce(emirate, '') = '' THEN 'Unknown' ELSE emirate END AS emirate,
       CASE WHEN coalesce(seniority_band, '') = '' THEN 'Unknown' ELSE seniority_band END AS seniority_band,
       CASE WHEN coalesce(employment_type, '') = '' THEN 'Unknown' ELSE employment_type END AS employment_type,
       CASE WHEN coalesce(company_size_band, '') = '' THEN 'Unknown' ELSE company_size_band END AS company_size_band,
       coalesce(skills_count, 0)::INTEGER AS skills_count,
       CASE WHEN is_mnc THEN 1 ELSE 0 END::INTEGER AS is_mnc_num
FROM jobs
