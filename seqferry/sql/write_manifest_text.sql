-- Text manifest lines (digest, two spaces, path) of every hashed file, leaving out the manifest itself.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, rel_path ORDER BY mtime DESC NULLS LAST, size DESC NULLS LAST, readable DESC, sha256(content) DESC NULLS LAST) AS rn
  FROM src_entries WHERE NOT is_dir AND readable AND content IS NOT NULL)
SELECT dataset, rel_path, sha256(content) || '  ' || rel_path AS line
FROM f WHERE rn = 1 AND regexp_replace(rel_path, '^(\./)+', '') <> 'sha256sums.txt'
