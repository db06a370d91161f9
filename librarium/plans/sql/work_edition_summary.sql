-- uses: current_edition_keys
SELECT work_key, count(DISTINCT key) AS editions,
       count(DISTINCT key) FILTER (WHERE has_isbn) AS with_isbn,
       list_sort(list_distinct(flatten(list(language_keys)))) AS languages,
       length(list_distinct(flatten(list(publishers)))) AS publishers
FROM (SELECT key, has_isbn, language_keys, publishers, unnest(work_keys) AS work_key FROM current_edition_keys)
GROUP BY work_key
