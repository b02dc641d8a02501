-- One-row profile of the warehouse postings as a batch.
WITH j AS (SELECT * FROM jobs),
h AS (
  SELECT count(*) AS total_jobs,
         round_even(100 * (count(*) FILTER (WHERE salary_aed_monthly > 0))::DECIMAL(38,6) / nullif(count(*), 0), 1)::DOUBLE AS salary_coverage_pct,
         round_even(100 * (count(*) FILTER (WHERE coalesce(salary_imputed_flag, false)))::DECIMAL(38,6) / nullif(count(*), 0), 1)::DOUBLE AS imputed_flag_pct,
         round_even(avg(completeness_score::DECIMAL(28,6)), 1)::DOUBLE AS avg_completeness,
         round_even(avg(confidence_score::DECIMAL(28,6)), 1)::DOUBLE AS avg_confidence
  FROM j
),
t AS (SELECT count(*) FILTER (WHERE skill IS NOT NULL AND skill <> '') AS total_skill_tags FROM job_skills),
m AS (
  SELECT
    (SELECT map_from_entries(list({'k': salary_source, 'v': n})) FROM (SELECT salary_source, count(*) AS n FROM j WHERE salary_source IS NOT NULL GROUP BY 1)) AS salary_source_split,
    (SELECT map_from_entries(list({'k': emirate, 'v': n})) FROM (SELECT emirate, count(*) AS n FROM j WHERE emirate IS NOT NULL GROUP BY 1)) AS emirate_breakdown,
    (SELECT map_from_entries(list({'k': sector, 'v': n})) FROM (SELECT sector, count(*) AS n FROM j WHERE sector IS NOT NULL GROUP BY 1)) AS sector_breakdown,
    (SELECT map_from_entries(list({'k': seniority_band, 'v': n})) FROM (SELECT seniority_band, count(*) AS n FROM j WHERE seniority_band IS NOT NULL GROUP BY 1)) AS seniority_breakdown,
    (SELECT map_from_entries(list({'k': source, 'v': n})) FROM (SELECT source, count(*) AS n FROM j WHERE source IS NOT NULL GROUP BY 1)) AS sources
)
SELECT 'run-2026-07-01' AS run_id, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS transformed_at, total_jobs, total_skill_tags,
       salary_coverage_pct, imputed_flag_pct, avg_completeness, avg_confidence,
       salary_source_split, emirate_breakdown, sector_breakdown, seniority_breakdown, sources
FROM h, t, m
