-- uses: current_edition_keys
SELECT a.author AS author_a, b.author AS author_b, count(DISTINCT a.key) AS editions
FROM (SELECT key, unnest(author_keys) AS author FROM current_edition_keys) a
JOIN (SELECT key, unnest(author_keys) AS author FROM current_edition_keys) b
  ON a.key = b.key AND a.author < b.author
GROUP BY a.author, b.author
