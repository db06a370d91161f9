-- uses: silver_books
SELECT author,
       avg(average_rating) AS average_rating,
       sum(ratings_count)::BIGINT AS total_ratings,
       count(*) AS total_books,
       list_sort(list_distinct(list(title))) AS books_titles,
       list_sort(list_distinct(list(language))) AS languages,
       list_sort(list_distinct(flatten(list(categories)))) AS category,
       list_sort(list_distinct(list(publisher))) AS publisher
FROM (SELECT *, unnest(list_distinct(authors)) AS author FROM silver_books)
WHERE author IS NOT NULL
GROUP BY author
