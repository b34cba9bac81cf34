-- SHA-256 and length of every readable file with content.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, rel_path ORDER BY mtime DESC NULLS LAST, size DESC NULLS LAST, readable DESC, sha256(content) DESC NULLS LAST) AS rn
  FROM src_entries WHERE NOT is_dir AND readable AND content IS NOT NULL)
SELECT dataset, rel_path, octet_length(content)::BIGINT AS size, sha256(content) AS sha256 FROM f WHERE rn = 1
