-- uses: current_edition_records, stored_answers
SELECT language, count(*) AS editions,
       count(*) FILTER (WHERE status = 'matched') AS matched,
       count(*) FILTER (WHERE status = 'unmatched') AS unmatched,
       count(*) FILTER (WHERE status = 'unsettled') AS unsettled,
       count(*) FILTER (WHERE status = 'never_tried') AS never_tried
FROM (
  SELECT c.language,
         CASE WHEN coalesce(s.n_items, 0) >= 1 THEN 'matched'
              WHEN coalesce(s.has_kind, false) THEN 'unmatched'
              WHEN t.isbn IS NOT NULL THEN 'unsettled'
              ELSE 'never_tried' END AS status
  FROM (
    SELECT coalesce(isbn_13, isbn_10) AS isbn,
           CASE WHEN json_type(j, '$.languages') = 'ARRAY' THEN json_extract_string(j, '$.languages[0].key') END AS language
    FROM current_edition_records WHERE has_isbn
  ) c
  LEFT JOIN (
    SELECT isbn,
           CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_array_length(body, '$.items') END AS n_items,
           coalesce(json_type(body, '$.kind') <> 'NULL', false) AS has_kind
    FROM stored_answers
  ) s ON s.isbn = c.isbn
  LEFT JOIN (SELECT DISTINCT isbn FROM lookup_responses WHERE isbn IS NOT NULL) t ON t.isbn = c.isbn
)
GROUP BY language
