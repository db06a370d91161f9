-- uses: edition_payloads
SELECT DISTINCT k FROM (SELECT json_extract_string(j, '$.key') AS k FROM edition_payloads) WHERE k IS NOT NULL
