-- uses: silver_books
SELECT language,
       avg(average_rating) AS average_rating,
       sum(ratings_count)::BIGINT AS total_ratings,
       count(*) AS total_books,
       list_sort(list_distinct(list(title))) AS books_titles,
       list_sort(list_distinct(flatten(list(categories)))) AS category,
       list_sort(list_distinct(flatten(list(authors)))) AS author,
       list_sort(list_distinct(list(publisher))) AS publisher
FROM silver_books
WHERE language IS NOT NULL
GROUP BY language
