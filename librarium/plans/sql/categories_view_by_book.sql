-- uses: silver_books
SELECT category,
       avg(average_rating) AS average_rating,
       sum(ratings_count)::BIGINT AS total_ratings,
       count(*) AS total_books,
       list_sort(list_distinct(list(title))) AS books_titles,
       list_sort(list_distinct(list(language))) AS languages,
       list_sort(list_distinct(flatten(list(authors)))) AS author,
       list_sort(list_distinct(list(publisher))) AS publisher
FROM (SELECT *, unnest(list_distinct(categories)) AS category FROM silver_books)
WHERE category IS NOT NULL
GROUP BY category
