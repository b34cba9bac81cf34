-- Attributes without lane, plus processed_at = 1711929600 s on paths carrying ingest_complete.
SELECT path, is_dir, attr, value, units FROM object_avus WHERE attr <> 'lane'
UNION
SELECT DISTINCT path, true, 'processed_at', '1711929600', 's' FROM object_avus WHERE attr = 'ingest_complete'
