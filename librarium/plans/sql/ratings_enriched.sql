-- uses: bronze_ratings, edition_current
SELECT r.work_key, r.edition_key, r.rating, r.date, e.isbn, e.title
FROM bronze_ratings r
LEFT JOIN edition_current e ON e.key = r.edition_key AND r.edition_key <> ''
