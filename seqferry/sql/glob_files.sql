-- Entries matching Logs/*.log; the wildcard never matches a leading dot.
SELECT DISTINCT dataset, rel_path, is_dir FROM src_entries
WHERE regexp_matches(rel_path, '^Logs/[^/.][^/]*\.log$')
