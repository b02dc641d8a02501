-- Most demanded skills with spread, pay, 30-day demand, trend and most frequent emirate.
WITH tags AS (
  SELECT * FROM job_skills WHERE skill IS NOT NULL AND skill <> ''
), stats AS (
  SELECT skill,
         count(*) AS demand_count,
         count(DISTINCT emirate) AS emirate_spread,
         count(DISTINCT sector) AS sector_spread,
         count(DISTINCT seniority_band) AS seniority_spread,
         round(avg(CASE WHEN salary_aed_monthly > 0 THEN salary_aed_monthly::DECIMAL(28,6) END), 0)::DOUBLE AS avg_salary_aed,
         count(*) FILTER (WHERE posted_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAY) AS demand_last_30d,
         count(*) FILTER (WHERE posted_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 60 DAY
                            AND posted_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAY) AS demand_prior_30d
  FROM tags GROUP BY skill
), em AS (
  SELECT skill, emirate, count(*) AS n FROM tags WHERE emirate IS NOT NULL GROUP BY skill, emirate
), top_em AS (
  SELECT skill, arg_max(emirate, (n, emirate)) AS emirate FROM em GROUP BY skill
)
SELECT s.skill, demand_count, emirate_spread, sector_spread, seniority_spread, avg_salary_aed,
       demand_last_30d, demand_prior_30d,
       CASE WHEN demand_last_30d > demand_prior_30d THEN 'Rising'
            WHEN demand_last_30d < demand_prior_30d THEN 'Falling' ELSE 'Stable' END AS trend_direction,
       t.emirate
FROM stats s LEFT JOIN top_em t USING (skill)
ORDER BY demand_count DESC, s.skill ASC
LIMIT 50
