-- uses: edition_payloads
SELECT DISTINCT w FROM (SELECT unnest(CASE WHEN json_type(j, '$.works') = 'ARRAY' THEN list_distinct(list_filter(list_transform(json_extract(j, '$.works[*]'), lambda a: json_extract_string(a, '$.key')), lambda x: x IS NOT NULL)) END) AS w FROM edition_payloads) WHERE w IS NOT NULL
