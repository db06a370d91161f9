-- uses: first_volumes
SELECT isbn, n_items::INTEGER AS n_items, first_id, match_position
FROM (
  SELECT isbn, n_items, json_extract_string(v, '$.id') AS first_id,
         nullif(list_position(
           list_transform(json_extract(body, '$.items[*]'),
             lambda it: coalesce(list_contains(
               list_transform(CASE WHEN json_type(it, '$.volumeInfo.industryIdentifiers') = 'ARRAY'
                                   THEN json_extract(it, '$.volumeInfo.industryIdentifiers[*]') END,
                              lambda x: json_extract_string(x, '$.identifier')), isbn), false)),
           true), 0)::INTEGER AS match_position
  FROM first_volumes
)
WHERE match_position IS NULL OR match_position <> 1
