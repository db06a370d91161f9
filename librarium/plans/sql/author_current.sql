-- uses: current_author_records
SELECT key,
       json_extract_string(j, '$.name') AS name,
       json_extract_string(j, '$.personal_name') AS personal_name,
       json_extract_string(j, '$.birth_date') AS birth_date,
       json_extract_string(j, '$.death_date') AS death_date,
       revision, dump_date
FROM current_author_records
