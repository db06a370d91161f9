-- uses: compared_texts
SELECT field, count(*) FILTER (WHERE c AND s) AS in_both, count(*) FILTER (WHERE c AND NOT s) AS catalog_only,
       count(*) FILTER (WHERE s AND NOT c) AS service_only, count(*) FILTER (WHERE NOT c AND NOT s) AS in_neither,
       CASE WHEN field NOT IN ('authors', 'language', 'categories') THEN count(*) FILTER (WHERE c AND s AND cv <> sv) END AS differ
FROM (
  SELECT field, coalesce(a NOT IN ('', '0'), false) OR (field = 'pages' AND a IS NOT NULL) AS c,
         coalesce(b NOT IN ('', '0'), false) OR (field = 'pages' AND b IS NOT NULL) AS s,
         trim(regexp_replace(lower(nfc_normalize(a)), '\s+', ' ', 'g')) AS cv,
         trim(regexp_replace(lower(nfc_normalize(b)), '\s+', ' ', 'g')) AS sv
  FROM (
    SELECT unnest([
      {'field': 'title', 'a': texts[1], 'b': s.title},
      {'field': 'subtitle', 'a': texts[2], 'b': s.subtitle},
      {'field': 'description', 'a': texts[3], 'b': s.description},
      {'field': 'authors', 'a': authors::VARCHAR, 'b': len(s.authors)::VARCHAR},
      {'field': 'publisher', 'a': publisher, 'b': s.publisher},
      {'field': 'pages', 'a': pages, 'b': s.page_count::VARCHAR},
      {'field': 'language', 'a': languages::VARCHAR, 'b': s.language},
      {'field': 'categories', 'a': subjects::VARCHAR, 'b': len(s.categories)::VARCHAR}
    ], recursive := true)
    FROM compared_texts
  )
)
GROUP BY field
