-- Every posting with its age in calendar days.
SELECT job_id, source, title, title_normalized, company, city, emirate, sector, seniority_band, employment_type,
       remote, salary_aed_monthly, salary_source, company_size_band, is_mnc, company_hq_country, skills_count,
       completeness_score, posted_at, (DATE '2026-07-01' - CAST(posted_at AS DATE))::INTEGER AS days_since_posted,
       apply_link, salary_imputed_flag, confidence_score, run_id, ingestion_timestamp, last_seen_at
FROM jobs
