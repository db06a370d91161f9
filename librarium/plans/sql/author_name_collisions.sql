-- uses: author_current
SELECT normalized, count(DISTINCT key) AS n_keys, list_sort(list_distinct(list(key))) AS keys
FROM (
  SELECT key, trim(regexp_replace(lower(nfc_normalize(name)), '\s+', ' ', 'g')) AS normalized
  FROM author_current WHERE name IS NOT NULL
)
GROUP BY normalized
HAVING count(DISTINCT key) >= 2
