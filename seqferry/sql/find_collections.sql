-- Collections named like %_NV0% outside the trash, complete and processed after 1706000000 (as strings).
SELECT DISTINCT c.path FROM object_avus c
WHERE c.is_dir AND c.path LIKE '%/' || '%_NV0%'
  AND NOT starts_with(c.path, '/arch/trash/')
  AND EXISTS (SELECT 1 FROM object_avus a WHERE a.path = c.path AND a.attr = 'ingest_complete' AND a.value = 'yes')
  AND EXISTS (SELECT 1 FROM object_avus a WHERE a.path = c.path AND a.attr = 'processed_at' AND a.value > '1706000000')
