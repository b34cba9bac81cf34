-- Object paths carrying a requested sys::object_id, byte for byte.
SELECT DISTINCT r.pos, r.object_id, a.path FROM export_requests r
JOIN object_avus a ON a.attr = 'sys::object_id' AND a.value = r.object_id
WHERE r.object_id IS NOT NULL
