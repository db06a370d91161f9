-- uses: book_pairs
SELECT language,
       avg(average_rating) AS average_rating,
       sum(ratings_count)::BIGINT AS total_ratings,
       count(isbn) AS total_books,
       list_sort(list_distinct(list(title))) AS books_titles,
       list_sort(list_distinct(list(category))) AS category,
       list_sort(list_distinct(list(author))) AS author,
       list_sort(list_distinct(list(publisher))) AS publisher
FROM book_pairs
WHERE language IS NOT NULL
GROUP BY language
