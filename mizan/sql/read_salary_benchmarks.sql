-- Benchmarks usable for filling.
SELECT bench_id, title_normalized, seniority_band, median_aed_monthly::INTEGER AS median_aed_monthly FROM salary_benchmarks
