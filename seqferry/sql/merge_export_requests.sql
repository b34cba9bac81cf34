-- Paths found by id plus paths requested literally, duplicates kept.
SELECT pos, path, 'id' AS via FROM (
  SELECT DISTINCT r.pos, a.path FROM export_requests r
  JOIN object_avus a ON a.attr = 'sys::object_id' AND a.value = r.object_id WHERE r.object_id IS NOT NULL)
UNION ALL
SELECT pos, path, 'path' AS via FROM export_requests WHERE path IS NOT NULL
