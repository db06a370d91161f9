-- uses: book_categories
SELECT category, count(*) AS books, count(page_count) AS with_pages,
       min(page_count) AS min_pages, max(page_count) AS max_pages,
       avg(page_count) AS avg_pages, quantile_cont(page_count, 0.5)::DOUBLE AS median_pages
FROM book_categories
GROUP BY category
