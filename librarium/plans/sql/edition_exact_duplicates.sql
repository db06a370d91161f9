SELECT line, dump_date, count(*) AS copies
FROM edition_dump
GROUP BY line, dump_date
HAVING count(*) >= 2
