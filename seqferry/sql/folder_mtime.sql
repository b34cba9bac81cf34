-- Newest file mtime below each directory, by brute force over all pairs of one run.
WITH d AS (SELECT DISTINCT dataset, rel_path FROM src_entries WHERE is_dir),
f AS (SELECT dataset, rel_path, mtime FROM src_entries WHERE NOT is_dir AND mtime IS NOT NULL)
SELECT d.dataset, d.rel_path, coalesce(max(f.mtime), 0)::BIGINT AS mtime
FROM d LEFT JOIN f ON f.dataset = d.dataset AND (d.rel_path = '.' OR starts_with(f.rel_path, d.rel_path || '/'))
GROUP BY d.dataset, d.rel_path
