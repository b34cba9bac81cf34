-- Destination of every file of the hot run imported on its own into /arch/incoming (no trailing slash: used as given).
SELECT DISTINCT rel_path, '/arch/incoming/' || regexp_replace(rel_path, '^(\./)+', '') AS dst_path
FROM src_entries
WHERE NOT is_dir AND dataset = '/mnt/seq/nv01/240212_NV01_0421_BHQX7TDRX5'
