-- Files untouched for an hour before 2024-04-01.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, rel_path ORDER BY mtime DESC NULLS LAST, size DESC NULLS LAST, readable DESC, sha256(content) DESC NULLS LAST) AS rn
  FROM src_entries WHERE NOT is_dir)
SELECT dataset, rel_path, coalesce(mtime < 1711929600 - 3600, false) AS eligible FROM f WHERE rn = 1
