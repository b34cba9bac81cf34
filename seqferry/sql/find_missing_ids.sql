-- Requested ids no object carries.
SELECT r.pos, r.object_id FROM export_requests r
WHERE r.object_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM object_avus a WHERE a.attr = 'sys::object_id' AND a.value = r.object_id)
