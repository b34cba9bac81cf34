-- ingest_complete = no on every collection without that name.
SELECT DISTINCT path, 'ingest_complete' AS attr, 'no' AS value, '' AS units FROM object_avus c
WHERE is_dir AND NOT EXISTS (SELECT 1 FROM object_avus a WHERE a.path = c.path AND a.attr = 'ingest_complete')
