-- Files whose path does not start with tmp, a ._COPYING_ name or .nfs, ignoring case.
SELECT DISTINCT dataset, rel_path FROM src_entries
WHERE NOT is_dir
  AND NOT regexp_matches(rel_path, '(?i)^(?:tmp)')
  AND NOT regexp_matches(rel_path, '(?i)^(?:.*\._COPYING_)')
  AND NOT regexp_matches(rel_path, '(?i)^(?:\.nfs)')
