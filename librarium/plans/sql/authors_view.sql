-- uses: book_pairs
SELECT author,
       avg(average_rating) AS average_rating,
       sum(ratings_count)::BIGINT AS total_ratings,
       count(isbn) AS total_books,
       list_sort(list_distinct(list(title))) AS books_titles,
       list_sort(list_distinct(list(language))) AS languages,
       list_sort(list_distinct(list(category))) AS category,
       list_sort(list_distinct(list(publisher))) AS publisher
FROM book_pairs
WHERE author IS NOT NULL
GROUP BY author
