-- uses: volume_sale_access
SELECT country, list_currency, count(*) AS books, min(list_price) AS min_list, max(list_price) AS max_list,
       avg(list_price) AS avg_list, avg(retail_price) AS avg_retail
FROM volume_sale_access
WHERE list_price IS NOT NULL
GROUP BY country, list_currency
