-- uses: stored_answers
SELECT isbn,
       json_extract_string(v, '$.selfLink') AS selfLink,
       json_extract_string(v, '$.volumeInfo.title') AS title,
       json_extract_string(v, '$.volumeInfo.subtitle') AS subtitle,
       CASE WHEN json_type(v, '$.volumeInfo.authors') = 'ARRAY' THEN json_extract_string(v, '$.volumeInfo.authors[*]') END AS authors,
       json_extract_string(v, '$.volumeInfo.publisher') AS publisher,
       json_extract_string(v, '$.volumeInfo.description') AS description,
       CASE WHEN json_type(v, '$.volumeInfo.industryIdentifiers') = 'ARRAY'
            THEN list_transform(json_extract(v, '$.volumeInfo.industryIdentifiers[*]'), lambda x: json_extract_string(x, '$.type')) END AS industry_identifiers_type,
       CASE WHEN json_type(v, '$.volumeInfo.industryIdentifiers') = 'ARRAY'
            THEN list_transform(json_extract(v, '$.volumeInfo.industryIdentifiers[*]'), lambda x: json_extract_string(x, '$.identifier')) END AS industry_identifiers_values,
       CASE WHEN json_type(v, '$.volumeInfo.pageCount') IN ('BIGINT', 'UBIGINT') THEN json_extract(v, '$.volumeInfo.pageCount')::BIGINT END AS page_count,
       CASE WHEN json_type(v, '$.volumeInfo.categories') = 'ARRAY' THEN json_extract_string(v, '$.volumeInfo.categories[*]') END AS categories,
       CASE WHEN json_type(v, '$.volumeInfo.averageRating') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(v, '$.volumeInfo.averageRating')::DOUBLE END AS average_rating,
       CASE WHEN json_type(v, '$.volumeInfo.ratingsCount') IN ('BIGINT', 'UBIGINT') THEN json_extract(v, '$.volumeInfo.ratingsCount')::BIGINT END AS ratings_count,
       json_extract_string(v, '$.volumeInfo.imageLinks.thumbnail') AS thumbnail_link,
       json_extract_string(v, '$.volumeInfo.language') AS language,
       json_extract_string(v, '$.volumeInfo.previewLink') AS previewLink,
       json_extract_string(v, '$.volumeInfo.infoLink') AS infoLink,
       json_extract_string(v, '$.volumeInfo.canonicalVolumeLink') AS canonicalVolumeLink
FROM (
  SELECT isbn, json_extract(body, '$.items[0]') AS v
  FROM stored_answers
  WHERE json_type(body, '$.items') = 'ARRAY'
)
