-- uses: author_payloads
SELECT json_extract_string(j, '$.key') AS key,
       json_extract_string(j, '$.name') AS name,
       json_extract_string(j, '$.birth_date') AS birth_date,
       json_extract_string(j, '$.death_date') AS death_date,
       json_extract_string(j, '$.location') AS location,
       json_extract_string(j, '$.date') AS date,
       json_extract_string(j, '$.entity_type') AS entity_type,
       json_extract_string(j, '$.fuller_name') AS fuller_name,
       json_extract_string(j, '$.personal_name') AS personal_name,
       json_extract_string(j, '$.title') AS title,
       revision,
       CASE WHEN json_type(j, '$.latest_revision') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.latest_revision')::BIGINT END AS latest_revision,
       CASE WHEN json_type(j, '$.alternate_names') = 'ARRAY' THEN json_extract_string(j, '$.alternate_names[*]') END AS alternate_names,
       CASE WHEN json_type(j, '$.photos') = 'ARRAY'
            THEN list_transform(json_extract(j, '$.photos[*]'),
                                lambda p: CASE WHEN json_type(p) IN ('BIGINT', 'UBIGINT') THEN p::BIGINT END) END AS photos,
       CASE WHEN json_type(j, '$.type') = 'OBJECT' THEN {'key': json_extract_string(j, '$.type.key')} END AS type,
       CASE WHEN json_type(j, '$.bio') = 'OBJECT'
            THEN {'key': json_extract_string(j, '$.bio.key'), 'value': json_extract_string(j, '$.bio.value')} END AS bio,
       CASE WHEN json_type(j, '$.remote_ids') = 'OBJECT'
            THEN {'wikidata': json_extract_string(j, '$.remote_ids.wikidata'), 'viaf': json_extract_string(j, '$.remote_ids.viaf')} END AS remote_ids,
       CASE WHEN json_type(j, '$.links') = 'ARRAY'
            THEN list_transform(json_extract(j, '$.links[*]'),
                   lambda l: CASE WHEN json_type(l) = 'OBJECT'
                                  THEN {'url': json_extract_string(l, '$.url'), 'title': json_extract_string(l, '$.title'),
                                        'type': CASE WHEN json_type(l, '$.type') = 'OBJECT' THEN {'key': json_extract_string(l, '$.type.key')} END}
                             END) END AS links,
       CASE WHEN json_type(j, '$.created') = 'OBJECT'
            THEN {'value': CASE WHEN regexp_full_match(substr(json_extract_string(j, '$.created.value'), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                THEN try_strptime(substr(json_extract_string(j, '$.created.value'), 1, 10), '%Y-%m-%d')::DATE END} END AS created,
       CASE WHEN json_type(j, '$.last_modified') = 'OBJECT'
            THEN {'value': CASE WHEN regexp_full_match(substr(json_extract_string(j, '$.last_modified.value'), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                THEN try_strptime(substr(json_extract_string(j, '$.last_modified.value'), 1, 10), '%Y-%m-%d')::DATE END} END AS last_modified
FROM author_payloads
