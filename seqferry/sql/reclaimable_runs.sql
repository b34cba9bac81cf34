-- Completed runs, and whether their source folder can be deleted without losing data.
WITH runs AS (SELECT DISTINCT dataset, '/arch/home/seq/' || regexp_extract(dataset, '[^/]*$') AS root FROM src_entries
              WHERE '/arch/home/seq/' || regexp_extract(dataset, '[^/]*$') IN (SELECT path FROM object_avus WHERE attr = 'ingest_complete' AND value = 'yes')),
files AS (
  SELECT dataset, rel_path, size, mtime, content FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, rel_path ORDER BY mtime DESC NULLS LAST, size DESC NULLS LAST, readable DESC, sha256(content) DESC NULLS LAST) AS rn
    FROM src_entries WHERE NOT is_dir AND dataset IN (SELECT dataset FROM runs)) s
  WHERE rn = 1),
r AS (SELECT pos, include, rtrim(dir, '/') AS d, file_regex FROM path_rules WHERE rule_set = 'scan_default'),
fp AS (SELECT f.*, CASE WHEN strpos(f.rel_path, '/') > 0 THEN regexp_extract(f.rel_path, '^(.*)/[^/]*$', 1) ELSE '' END AS parent,
              regexp_extract(f.rel_path, '[^/]*$') AS fname FROM files f),
dv AS (SELECT fp.dataset, fp.rel_path, r.include,
              row_number() OVER (PARTITION BY fp.dataset, fp.rel_path ORDER BY length(r.d) DESC, r.pos) AS rn
       FROM fp JOIN r ON r.file_regex IS NULL AND (r.d = '' OR fp.parent = r.d OR starts_with(fp.parent, r.d || '/'))),
fm AS (SELECT fp.dataset, fp.rel_path, count(*) AS n_rules, bool_or(NOT r.include) AS has_exclude, bool_or(r.include) AS has_include
       FROM fp JOIN r ON r.file_regex IS NOT NULL AND r.d = fp.parent AND regexp_matches(fp.fname, '(?i)^(?:' || r.file_regex || ')')
       GROUP BY fp.dataset, fp.rel_path),
verdict AS (SELECT fp.*, CASE WHEN fm.has_exclude THEN false WHEN fm.has_include THEN true ELSE coalesce(dv.include, true) END AS included
            FROM fp LEFT JOIN dv ON dv.dataset = fp.dataset AND dv.rel_path = fp.rel_path AND dv.rn = 1
                    LEFT JOIN fm ON fm.dataset = fp.dataset AND fm.rel_path = fp.rel_path),
verified AS (
  SELECT v.dataset, v.rel_path, v.size, r.root || '/' || v.rel_path AS dst_path,
         CASE WHEN o.name IS NULL AND (NOT v.included OR regexp_matches(v.rel_path, '(?i)^(?:tmp/)') OR regexp_matches(v.rel_path, '(?i)^(?:.*\._COPYING_)')) THEN 'excluded'
              WHEN o.name IS NULL THEN 'missing'
              WHEN v.content IS NULL THEN 'unreadable'
              WHEN octet_length(v.content) <> octet_length(o.content) THEN 'size_differs'
              WHEN sha256(v.content) <> sha256(o.content) THEN 'digest_differs' ELSE 'ok' END AS status
  FROM verdict v JOIN runs r USING (dataset) LEFT JOIN arch_objects o ON o.collection || '/' || o.name = r.root || '/' || v.rel_path),
counts AS (SELECT dataset, count(*) AS files, coalesce(sum(size), 0) AS bytes, count(*) FILTER (WHERE status NOT IN ('ok', 'excluded')) AS blocking FROM verified GROUP BY dataset)
SELECT r.dataset, coalesce(c.files, 0)::BIGINT AS files, coalesce(c.bytes, 0)::BIGINT AS bytes, coalesce(c.blocking, 0)::BIGINT AS blocking,
       coalesce(c.blocking, 0) = 0 AND r.dataset NOT IN (SELECT dataset FROM src_entries WHERE NOT readable) AS reclaimable
FROM runs r LEFT JOIN counts c USING (dataset)
