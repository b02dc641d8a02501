-- Postings of one role joined into vacancies across gaps of at most 30 days.
WITH p AS (
  SELECT lower(regexp_replace(regexp_replace(company, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+', ' ', 'g')) AS employer,
         title_normalized, emirate, posted_at AS a, greatest(posted_at, last_seen_at) AS z
  FROM jobs WHERE posted_at IS NOT NULL AND last_seen_at IS NOT NULL
), o AS (
  SELECT *, max(z) OVER (PARTITION BY employer, title_normalized, emirate ORDER BY a, z ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM p WHERE employer <> ''
), n AS (
  SELECT *, sum(CASE WHEN epoch_us(a) - epoch_us(before) <= 30 * 86400000000 THEN 0 ELSE 1 END)
            OVER (PARTITION BY employer, title_normalized, emirate ORDER BY a, z ROWS UNBOUNDED PRECEDING) AS vacancy
  FROM o
)
SELECT employer, title_normalized, emirate, min(a) AS opened_at, max(z) AS last_open_at, count(*) AS postings,
       (epoch_us(max(z)) - epoch_us(min(a))) // 86400000000 AS days_open
FROM n GROUP BY employer, title_normalized, emirate, vacancy
