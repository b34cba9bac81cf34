-- Copy, replace or skip by the SHA-256 of source and stored bytes.
WITH files AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, rel_path ORDER BY mtime DESC NULLS LAST, size DESC NULLS LAST, readable DESC, sha256(content) DESC NULLS LAST) AS rn
                 FROM src_entries WHERE NOT is_dir) WHERE rn = 1),
objects AS (SELECT DISTINCT ON (collection, name) collection || '/' || name AS path, size, modify_time, checksum, content FROM arch_objects)
SELECT f.dataset, f.rel_path,
       CASE WHEN o.path IS NULL THEN 'copy' WHEN coalesce(sha256(f.content) = sha256(o.content), false) THEN 'skip'
            ELSE 'replace' END AS action
FROM files f LEFT JOIN objects o ON o.path = '/arch/home/seq/' || regexp_extract(f.dataset, '[^/]*$') || '/' || f.rel_path
