-- Digest of every file of each run that has RTAComplete.txt but no top-level sha256sums*.txt, when all its files are readable.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, rel_path ORDER BY mtime DESC NULLS LAST, size DESC NULLS LAST, readable DESC, sha256(content) DESC NULLS LAST) AS rn
  FROM src_entries WHERE NOT is_dir),
picked AS (SELECT * FROM f WHERE rn = 1),
runs AS (SELECT dataset, bool_or(rel_path = 'RTAComplete.txt') AS flagged,
                bool_or(regexp_matches(rel_path, '^sha256sums[^/]*\.txt$')) AS has_manifest,
                bool_and(readable AND content IS NOT NULL) AS healthy
         FROM picked GROUP BY dataset)
SELECT dataset, rel_path, sha256(content) AS sha256
FROM picked
WHERE dataset IN (SELECT dataset FROM runs WHERE flagged AND NOT has_manifest AND healthy)
  AND regexp_replace(rel_path, '^(\./)+', '') <> 'sha256sums.txt'
