-- Multinational flag, size band and head-office country from name markers.
WITH names AS (
  SELECT DISTINCT n AS company FROM (
    SELECT coalesce(regexp_replace(employer_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '') AS n FROM feed_flat
    UNION ALL
    SELECT coalesce(regexp_replace(company.display_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '') FROM feed_nested)
  WHERE n <> ''
), m AS (
  SELECT n.company, r.vocabulary, r.label, r.priority
  FROM names n JOIN rule_terms r ON r.vocabulary IN ('mnc_marker', 'size_marker', 'hq_marker')
   AND CASE WHEN r.whole_word THEN regexp_matches(lower(n.company), '(^|[^\pL\pN])' || regexp_escape(r.term) || '($|[^\pL\pN])')
            ELSE contains(lower(n.company), r.term) END
), agg AS (
  SELECT company,
         bool_or(vocabulary = 'mnc_marker') AS is_mnc,
         arg_min(label, priority) FILTER (WHERE vocabulary = 'size_marker') AS size,
         arg_min(label, priority) FILTER (WHERE vocabulary = 'hq_marker') AS hq
  FROM m GROUP BY company
)
SELECT n.company, coalesce(a.is_mnc, false) AS is_mnc,
       CASE WHEN coalesce(a.is_mnc, false) AND a.size IS NULL THEN '1000+' ELSE coalesce(a.size, 'Unknown') END AS company_size_band,
       coalesce(a.hq, 'Unknown') AS company_hq_country, 'Unknown' AS company_industry,
       NULL::DOUBLE AS glassdoor_rating, 'heuristic' AS enrichment_source
FROM names n LEFT JOIN agg a USING (company)
