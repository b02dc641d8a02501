-- First registry hit's country and industry over the name heuristics.
WITH hits AS (
  SELECT DISTINCT ON (company) company, results.companies[1].company AS hit
  FROM registry_hits
  WHERE results.companies[1].company.registered_address IS NOT NULL
), m AS (
  SELECT h.company, r.vocabulary, r.label, r.priority
  FROM hits h JOIN rule_terms r ON r.vocabulary IN ('mnc_marker', 'size_marker', 'hq_marker')
   AND CASE WHEN r.whole_word THEN regexp_matches(lower(h.company), '(^|[^\pL\pN])' || regexp_escape(r.term) || '($|[^\pL\pN])')
            ELSE contains(lower(h.company), r.term) END
), agg AS (
  SELECT company, bool_or(vocabulary = 'mnc_marker') AS mnc,
         arg_min(label, priority) FILTER (WHERE vocabulary = 'size_marker') AS size,
         arg_min(label, priority) FILTER (WHERE vocabulary = 'hq_marker') AS hq
  FROM m GROUP BY company
)
SELECT h.company,
       coalesce(h.hit.registered_address.country <> 'AE', true) AS is_mnc,
       CASE WHEN coalesce(a.mnc, false) AND a.size IS NULL THEN '1000+' ELSE coalesce(a.size, 'Unknown') END AS company_size_band,
       CASE WHEN coalesce(h.hit.registered_address.country, 'Unknown') <> 'Unknown'
            THEN h.hit.registered_address.country ELSE coalesce(a.hq, 'Unknown') END AS company_hq_country,
       coalesce(h.hit.industry_codes[1].description, 'Unknown') AS company_industry,
       'opencorporates+heuristic' AS enrichment_source
FROM hits h LEFT JOIN agg a USING (company)
