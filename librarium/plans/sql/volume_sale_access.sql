-- uses: first_volumes
SELECT isbn,
       json_extract_string(v, '$.saleInfo.country') AS country,
       json_extract_string(v, '$.saleInfo.saleability') AS saleability,
       CASE WHEN json_type(v, '$.saleInfo.isEbook') = 'BOOLEAN' THEN json_extract(v, '$.saleInfo.isEbook')::BOOLEAN END AS is_ebook,
       CASE WHEN json_type(v, '$.saleInfo.listPrice.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(v, '$.saleInfo.listPrice.amount')::DOUBLE END AS list_price,
       json_extract_string(v, '$.saleInfo.listPrice.currencyCode') AS list_currency,
       CASE WHEN json_type(v, '$.saleInfo.retailPrice.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(v, '$.saleInfo.retailPrice.amount')::DOUBLE END AS retail_price,
       json_extract_string(v, '$.saleInfo.retailPrice.currencyCode') AS retail_currency,
       json_extract_string(v, '$.accessInfo.viewability') AS viewability,
       CASE WHEN json_type(v, '$.accessInfo.publicDomain') = 'BOOLEAN' THEN json_extract(v, '$.accessInfo.publicDomain')::BOOLEAN END AS public_domain,
       CASE WHEN json_type(v, '$.accessInfo.epub.isAvailable') = 'BOOLEAN' THEN json_extract(v, '$.accessInfo.epub.isAvailable')::BOOLEAN END AS epub_available,
       CASE WHEN json_type(v, '$.accessInfo.pdf.isAvailable') = 'BOOLEAN' THEN json_extract(v, '$.accessInfo.pdf.isAvailable')::BOOLEAN END AS pdf_available
FROM first_volumes
