-- Spells of fetches at most four weeks apart that ended over four weeks before the newest fetch.
WITH l AS (
  SELECT DISTINCT landing_seq, job_id, fetched_at FROM feed_flat
), g AS (
  SELECT *, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w) AS gap FROM l
  WHERE regexp_replace(job_id, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+', '', 'g') <> ''
  WINDOW w AS (PARTITION BY job_id ORDER BY fetched_at, landing_seq)
), s AS (
  SELECT *, count(*) FILTER (gap IS NULL OR gap > 28 * 86400000000)
            OVER (PARTITION BY job_id ORDER BY fetched_at, landing_seq ROWS UNBOUNDED PRECEDING) AS spell
  FROM g
)
SELECT job_id, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at, count(DISTINCT landing_seq) AS landings
FROM s GROUP BY job_id, spell
HAVING (SELECT epoch_us(max(fetched_at)) FROM feed_flat) - epoch_us(max(fetched_at)) > 28 * 86400000000
