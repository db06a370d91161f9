-- uses: edition_fields
SELECT key,
       CASE WHEN new_type = 'delete' THEN 'deleted'
            WHEN new_type = 'redirect' THEN 'redirected'
            WHEN old_revision IS NULL AND n_old = 0 THEN 'added'
            ELSE 'updated' END AS change,
       old_revision, new_revision
FROM (
  SELECT key,
         max(revision) FILTER (WHERE dump_date = d) AS new_revision,
         arg_max(type_key, (coalesce(revision, -1), line)) FILTER (WHERE dump_date = d) AS new_type,
         max(revision) FILTER (WHERE dump_date < d) AS old_revision,
         count(*) FILTER (WHERE dump_date < d) AS n_old,
         count(*) FILTER (WHERE dump_date = d) AS n_new
  FROM edition_fields, (SELECT max(dump_date) AS d FROM edition_dump)
  WHERE key IS NOT NULL
  GROUP BY key
)
WHERE n_new > 0
