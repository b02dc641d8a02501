-- Error of the median of all other peers' salaries, per peer level.
WITH t AS (
  SELECT row_number() OVER () AS r, salary_aed_monthly AS s, title_normalized AS t, emirate AS e, seniority_band AS b, sector AS c
  FROM jobs WHERE salary_source = 'reported' AND salary_aed_monthly BETWEEN 2000 AND 200000
), k AS (
  SELECT r, s, 'L1' AS level, CASE WHEN t IS NOT NULL AND e IS NOT NULL AND b IS NOT NULL THEN [t, e, b] END AS peers FROM t
  UNION ALL SELECT r, s, 'L2', CASE WHEN c IS NOT NULL AND e IS NOT NULL AND b IS NOT NULL THEN [c, e, b] END FROM t
  UNION ALL SELECT r, s, 'L3', CASE WHEN c IS NOT NULL AND b IS NOT NULL THEN [c, b] END FROM t
  UNION ALL SELECT r, s, 'L4', CASE WHEN c IS NOT NULL THEN [c] END FROM t
), m AS (
  SELECT a.level, a.r, a.s, round_even(median(o.s), 0) AS estimate
  FROM k a JOIN k o ON a.level = o.level AND a.peers = o.peers AND a.r <> o.r GROUP BY ALL
)
SELECT l.level, count(m.r) AS tested_rows,
       100.0 * count(m.r) / nullif((SELECT count(*) FROM t), 0) AS coverage_pct,
       avg(abs(estimate - s)) AS mae_aed, avg(100 * abs(estimate - s) / s) AS mape_pct
FROM (VALUES ('L1'), ('L2'), ('L3'), ('L4')) l(level) LEFT JOIN m ON m.level = l.level
GROUP BY l.level
