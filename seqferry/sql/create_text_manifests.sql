-- Manifest lines of every file of each run whose files all have readable bytes, leaving out the manifest itself.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, rel_path ORDER BY mtime DESC NULLS LAST, size DESC NULLS LAST, readable DESC, sha256(content) DESC NULLS LAST) AS rn
  FROM src_entries WHERE NOT is_dir),
picked AS (SELECT * FROM f WHERE rn = 1),
healthy AS (SELECT dataset FROM picked GROUP BY dataset HAVING bool_and(readable AND content IS NOT NULL))
SELECT dataset, rel_path, sha256(content) AS sha256, sha256(content) || '  ' || rel_path AS line
FROM picked
WHERE dataset IN (SELECT dataset FROM healthy) AND regexp_replace(rel_path, '^(\./)+', '') <> 'sha256sums.txt'
