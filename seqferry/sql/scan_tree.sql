-- One inventory row per entry; the greatest mtime, then size, stands for a path listed twice.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, rel_path
                               ORDER BY mtime DESC NULLS LAST, size DESC NULLS LAST, is_dir DESC, readable DESC) AS rn
  FROM src_entries),
verdict AS (SELECT dataset, bool_and(readable) AS listing_ok FROM src_entries GROUP BY dataset)
SELECT r.dataset, r.rel_path, r.is_dir, r.size, r.mtime, r.readable, v.listing_ok
FROM ranked r JOIN verdict v USING (dataset) WHERE rn = 1
