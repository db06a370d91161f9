-- uses: edition_current
SELECT isbn, count(DISTINCT key) AS n_keys, list_sort(list_distinct(list(key))) AS keys
FROM edition_current
WHERE isbn IS NOT NULL AND isbn <> ''
GROUP BY isbn
HAVING count(DISTINCT key) >= 2
