-- Object paths without their first four directories, under /export.
WITH o AS (SELECT DISTINCT collection || '/' || name AS path FROM arch_objects),
p AS (SELECT path, string_split(regexp_replace(path, '^/', ''), '/') AS pieces FROM o)
SELECT path, '/export/' || CASE WHEN len(pieces) >= 5 THEN array_to_string(pieces[5:], '/') ELSE pieces[len(pieces)] END AS out_path
FROM p
