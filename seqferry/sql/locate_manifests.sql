-- The one readable top-level sha256sums*.txt of each run, or why there is none.
WITH runs AS (SELECT DISTINCT dataset FROM src_entries WHERE rel_path = '.'),
m AS (SELECT dataset, rel_path, bool_and(readable) AS readable FROM src_entries
      WHERE NOT is_dir AND regexp_matches(rel_path, '^sha256sums[^/]*\.txt$') GROUP BY dataset, rel_path),
c AS (SELECT dataset, count(*) AS n, min(rel_path) AS rel_path, bool_and(readable) AS readable FROM m GROUP BY dataset)
SELECT r.dataset,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'missing' WHEN c.n > 1 THEN 'ambiguous' WHEN NOT c.readable THEN 'unreadable' ELSE 'ok' END AS status,
       CASE WHEN c.n = 1 AND c.readable THEN r.dataset || '/' || c.rel_path END AS manifest_path
FROM runs r LEFT JOIN c USING (dataset)
