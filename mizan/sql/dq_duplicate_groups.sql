-- Groups sharing a job id, and groups sharing the normalised content key.
WITH ids AS (SELECT count(*) FILTER (WHERE n > 1) AS g FROM (SELECT job_id, count(*) AS n FROM jobs GROUP BY job_id)),
content AS (
  SELECT count(*) FILTER (WHERE n > 1) AS g FROM (
    SELECT count(*) AS n FROM jobs
    GROUP BY lower(regexp_replace(coalesce(title_normalized, ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g')),
             lower(regexp_replace(coalesce(company, ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g')),
             lower(regexp_replace(coalesce(emirate, ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'))))
SELECT * FROM (
  SELECT 'staging_duplicates' AS check_name, 'warning' AS severity, 'job_id' AS field_name, g AS failed_groups FROM ids
  UNION ALL SELECT 'cross_source_duplicates', 'warning', 'title_normalized,company,emirate', g FROM content
) WHERE failed_groups > 0
