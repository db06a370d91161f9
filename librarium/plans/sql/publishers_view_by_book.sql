-- uses: silver_books
SELECT publisher,
       avg(average_rating) AS average_rating,
       sum(ratings_count)::BIGINT AS total_ratings,
       count(*) AS total_books,
       list_sort(list_distinct(list(title))) AS books_titles,
       list_sort(list_distinct(list(language))) AS languages,
       list_sort(list_distinct(flatten(list(authors)))) AS author,
       list_sort(list_distinct(flatten(list(categories)))) AS category
FROM silver_books
WHERE publisher IS NOT NULL
GROUP BY publisher
