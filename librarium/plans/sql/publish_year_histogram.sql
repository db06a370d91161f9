-- uses: current_edition_records
SELECT CASE WHEN regexp_matches(pd, '(^|[^0-9])[0-9]{4}([^0-9]|$)')
            THEN regexp_extract(pd, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2)::INTEGER END AS year,
       count(*) AS editions
FROM (SELECT json_extract_string(j, '$.publish_date') AS pd FROM current_edition_records WHERE has_isbn)
GROUP BY year
