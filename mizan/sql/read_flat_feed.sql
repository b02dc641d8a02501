-- Landed flat-feed rows as they are.
SELECT landing_seq, job_id, job_title, employer_name, job_min_salary, job_max_salary, job_salary_currency,
       job_posted_at_datetime_utc, job_is_remote, fetched_at
FROM feed_flat
