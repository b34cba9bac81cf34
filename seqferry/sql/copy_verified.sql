-- Outcome of one verified copy round of the dry-run plan: skipped files unchanged, deferred ones deferred,
-- moved files copied when their bytes are readable.
WITH files AS (
  SELECT dataset, rel_path, size, mtime, content FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, rel_path ORDER BY mtime DESC NULLS LAST, size DESC NULLS LAST, readable DESC, sha256(content) DESC NULLS LAST) AS rn
    FROM src_entries WHERE NOT is_dir) s
  WHERE rn = 1
    AND dataset IN (SELECT dataset FROM src_entries WHERE rel_path = '.' GROUP BY dataset HAVING bool_and(readable))
    AND NOT regexp_matches(rel_path, '(?i)^(?:tmp/)') AND NOT regexp_matches(rel_path, '(?i)^(?:.*\._COPYING_)')),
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
                    LEFT JOIN fm ON fm.dataset = fp.dataset AND fm.rel_path = fp.rel_path)
,
objects AS (
  SELECT path, coalesce(CASE WHEN regexp_matches(b64, '^[A-Za-z0-9+/]*={0,2}$') AND length(b64) % 4 = 0
                             THEN nullif(lower(hex(try(from_base64(b64)))), '') END, sha256(content)) AS dst_sha256
  FROM (SELECT DISTINCT ON (collection, name) collection || '/' || name AS path, content,
               CASE WHEN strpos(checksum, ':') > 0
                    THEN regexp_replace(substr(checksum, strpos(checksum, ':') + 1), '[^A-Za-z0-9+/=]', '', 'g') END AS b64
        FROM arch_objects)),
plan AS (
  SELECT v.dataset, v.rel_path, v.content IS NOT NULL AS has_bytes, '/arch/home/seq/' || regexp_extract(v.dataset, '[^/]*$') || '/' || v.rel_path AS dst_path, v.size,
         CASE WHEN v.mtime IS NULL OR v.mtime >= 1711929600 - 3600 THEN 'defer'
              WHEN o.path IS NULL THEN 'copy'
              WHEN coalesce(sha256(v.content) = o.dst_sha256, false) THEN 'skip' ELSE 'replace' END AS action
  FROM verdict v LEFT JOIN objects o ON o.path = '/arch/home/seq/' || regexp_extract(v.dataset, '[^/]*$') || '/' || v.rel_path
  WHERE v.included),
outcome AS (
  SELECT p.dataset, p.rel_path, p.size, p.action,
         CASE WHEN p.action = 'skip' THEN 'unchanged' WHEN p.action = 'defer' THEN 'deferred'
              WHEN p.has_bytes THEN 'copied' ELSE 'failed' END AS status
  FROM plan p)
SELECT dataset, rel_path, 1 AS round, status,
       CASE WHEN status IN ('copied', 'unchanged') THEN size WHEN status = 'deferred' THEN 0 END::BIGINT AS bytes
FROM outcome
