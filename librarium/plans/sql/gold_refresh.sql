-- uses: authors_view, categories_view, languages_view, publishers_view
SELECT 'authors' AS view, author AS group_key, average_rating, total_ratings, total_books, books_titles FROM authors_view
UNION ALL
SELECT 'categories', category, average_rating, total_ratings, total_books, books_titles FROM categories_view
UNION ALL
SELECT 'languages', language, average_rating, total_ratings, total_books, books_titles FROM languages_view
UNION ALL
SELECT 'publishers', publisher, average_rating, total_ratings, total_books, books_titles FROM publishers_view
