-- Archive objects below the search-mode root that no source file maps to.
WITH o AS (SELECT DISTINCT ON (collection, name) collection || '/' || name AS path, size FROM arch_objects),
below AS (SELECT path, size, split_part(substr(path, length('/arch/home/seq/') + 1), '/', 1) AS run_name
          FROM o WHERE starts_with(path, '/arch/home/seq/')),
mapped AS (SELECT DISTINCT '/arch/home/seq/' || regexp_extract(dataset, '[^/]*$') || '/' || rel_path AS path
           FROM src_entries WHERE NOT is_dir),
known AS (SELECT DISTINCT regexp_extract(dataset, '[^/]*$') AS run_name FROM src_entries)
SELECT b.path, b.size, b.run_name, k.run_name IS NOT NULL AS source_run_known
FROM below b LEFT JOIN known k ON k.run_name = b.run_name
WHERE NOT EXISTS (SELECT 1 FROM mapped m WHERE m.path = b.path)
