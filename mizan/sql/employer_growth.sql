-- Employers of each sector by roles open now against roles open 30 days before.
WITH p AS (
  SELECT sector, title_normalized, emirate, posted_at AS a, greatest(posted_at, last_seen_at) AS z,
         lower(regexp_replace(regexp_replace(company, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+', ' ', 'g')) AS employer
  FROM jobs WHERE posted_at IS NOT NULL AND last_seen_at IS NOT NULL
), e AS (
  SELECT sector, employer,
         count(DISTINCT (title_normalized, emirate)) FILTER (TIMESTAMPTZ '2026-07-01 00:00:00+00' BETWEEN a AND z) AS open_roles,
         count(DISTINCT (title_normalized, emirate)) FILTER (TIMESTAMPTZ '2026-06-01 00:00:00+00' BETWEEN a AND z) AS open_roles_before
  FROM p WHERE employer <> '' GROUP BY sector, employer
)
SELECT sector, employer, open_roles, open_roles_before, open_roles - open_roles_before AS growth,
       rank() OVER (PARTITION BY sector ORDER BY open_roles - open_roles_before DESC) AS growth_rank
FROM e WHERE open_roles > 0 OR open_roles_before > 0
