-- uses: current_edition_records, author_current, silver_books, valid_ratings
SELECT * FROM (
WITH editions AS (
  SELECT key, coalesce(isbn_13, isbn_10) AS isbn, title, j FROM current_edition_records WHERE has_isbn
),
listed AS (
  SELECT key, unnest(json_extract_string(j, '$.authors[*].key')) AS author, generate_subscripts(json_extract_string(j, '$.authors[*].key'), 1) AS at
  FROM editions WHERE json_type(j, '$.authors') = 'ARRAY'
),
names AS (
  SELECT l.key, list(a.name ORDER BY l.at) AS names
  FROM listed l JOIN author_current a ON a.key = l.author WHERE a.name IS NOT NULL GROUP BY l.key
),
dates AS (SELECT isbn, json_extract_string(body, '$.items[0].volumeInfo.publishedDate') AS published FROM stored_answers),
stars AS (SELECT edition_key, count(*) AS n, avg(stars) AS mean FROM valid_ratings GROUP BY edition_key)
SELECT e.key, e.isbn, coalesce(e.title, s.title) AS title, coalesce(n.names, s.authors) AS authors,
       coalesce(CASE WHEN json_type(e.j, '$.publishers') = 'ARRAY'
                     THEN list_filter(json_extract_string(e.j, '$.publishers[*]'), lambda p: p IS NOT NULL)[1] END, s.publisher) AS publisher,
       coalesce(json_extract_string(e.j, '$.publish_date'), d.published) AS published,
       coalesce(CASE WHEN json_type(e.j, '$.number_of_pages') IN ('BIGINT', 'UBIGINT') THEN json_extract(e.j, '$.number_of_pages')::BIGINT END, s.page_count) AS pages,
       coalesce(json_extract_string(e.j, '$.description.value'), s.description) AS description,
       s.categories, s.average_rating AS service_rating, coalesce(r.n, 0) AS ratings, r.mean AS avg_rating
FROM editions e
LEFT JOIN names n ON n.key = e.key
LEFT JOIN silver_books s ON s.isbn = e.isbn
LEFT JOIN dates d ON d.isbn = s.isbn
LEFT JOIN stars r ON r.edition_key = e.key
)
