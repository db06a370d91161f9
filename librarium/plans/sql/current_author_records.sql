-- uses: author_payloads
SELECT *
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY key
           ORDER BY revision DESC NULLS LAST, dump_date DESC, line DESC) AS rn
  FROM author_payloads
  WHERE key IS NOT NULL
)
WHERE rn = 1 AND coalesce(type_key NOT IN ('delete', 'redirect'), true)
