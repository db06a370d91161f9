-- uses: current_edition_records
SELECT key, has_isbn, j,
       CASE WHEN json_type(j, '$.authors') = 'ARRAY' THEN list_distinct(list_filter(list_transform(json_extract(j, '$.authors[*]'), lambda a: json_extract_string(a, '$.key')), lambda x: x IS NOT NULL)) END AS author_keys,
       CASE WHEN json_type(j, '$.works') = 'ARRAY' THEN list_distinct(list_filter(list_transform(json_extract(j, '$.works[*]'), lambda a: json_extract_string(a, '$.key')), lambda x: x IS NOT NULL)) END AS work_keys,
       CASE WHEN json_type(j, '$.languages') = 'ARRAY' THEN list_distinct(list_filter(list_transform(json_extract(j, '$.languages[*]'), lambda a: json_extract_string(a, '$.key')), lambda x: x IS NOT NULL)) END AS language_keys,
       CASE WHEN json_type(j, '$.publishers') = 'ARRAY' THEN list_distinct(json_extract_string(j, '$.publishers[*]')) END AS publishers,
       CASE WHEN json_type(j, '$.subjects') = 'ARRAY' THEN list_distinct(json_extract_string(j, '$.subjects[*]')) END AS subjects
FROM current_edition_records
