-- uses: current_edition_records, silver_books
SELECT json_extract_string(e.j, ['$.title', '$.subtitle', '$.description.value']) AS texts,
       CASE WHEN json_type(e.j, '$.publishers') = 'ARRAY'
            THEN list_filter(json_extract_string(e.j, '$.publishers[*]'), lambda p: p IS NOT NULL)[1] END AS publisher,
       CASE WHEN json_type(e.j, '$.number_of_pages') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(e.j, '$.number_of_pages') END AS pages,
       CASE WHEN json_type(e.j, '$.authors') = 'ARRAY' THEN json_array_length(e.j, '$.authors') END AS authors,
       CASE WHEN json_type(e.j, '$.languages') = 'ARRAY' THEN json_array_length(e.j, '$.languages') END AS languages,
       CASE WHEN json_type(e.j, '$.subjects') = 'ARRAY' THEN json_array_length(e.j, '$.subjects') END AS subjects,
       s
FROM current_edition_records e LEFT JOIN silver_books s ON s.isbn = coalesce(e.isbn_13, e.isbn_10)
WHERE e.has_isbn
