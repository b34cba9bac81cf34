-- Search-mode ingest of every discovered run: the first gate it fails (name, flag file, timestamps,
-- completion), else success or failed after copying its plan, with planned, failed and copied bytes.
WITH runs AS (
  SELECT dataset, regexp_extract(dataset, '[^/]*$') AS name
  FROM (SELECT dataset, bool_and(readable) AS ok FROM src_entries WHERE rel_path = '.' GROUP BY dataset)
  WHERE ok AND ((starts_with(dataset, '/mnt/seq/') AND len(string_split(substr(dataset, 10), '/')) = 2)
             OR (starts_with(dataset, '/data/ext/') AND len(string_split(substr(dataset, 11), '/')) = 2))),
coll AS (SELECT dataset, count(*) OVER (PARTITION BY name) > 1 AS collision FROM runs),
flag AS (SELECT r.dataset, max(s.mtime)::BIGINT AS flag_mtime FROM runs r
         LEFT JOIN src_entries s ON s.dataset = r.dataset AND NOT s.is_dir AND s.rel_path = 'CopyComplete.txt'
         GROUP BY r.dataset),
age AS (SELECT r.dataset, coalesce(max(s.mtime), 0)::BIGINT AS newest FROM runs r
        LEFT JOIN src_entries s ON s.dataset = r.dataset AND NOT s.is_dir AND s.mtime IS NOT NULL GROUP BY r.dataset),
req AS (SELECT DISTINCT attr, min_age_s FROM age_gates WHERE profile = 'standard'),
vals AS (SELECT path, attr, count(DISTINCT value) AS n, min(value) AS value
         FROM (SELECT DISTINCT path, attr, value FROM object_avus) GROUP BY path, attr),
ts AS (SELECT r.dataset, v.n, v.value, q.min_age_s,
              regexp_matches(v.value, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                AND isfinite(TRY_CAST(trim(v.value) AS DOUBLE)) AS numeric
       FROM runs r CROSS JOIN req q LEFT JOIN vals v ON v.path = '/arch/home/seq/' || r.name AND v.attr = q.attr),
tss AS (SELECT dataset,
               bool_or(coalesce(n, 0) = 0) AS ts_missing,
               bool_or(coalesce(n, 0) > 0 AND (n > 1 OR NOT numeric)) AS ts_invalid,
               bool_or(n = 1 AND numeric
                       AND 1711929600 < TRY_CAST(trunc(TRY_CAST(trim(value) AS DOUBLE)) AS BIGINT) + min_age_s) AS ts_too_new
        FROM ts GROUP BY dataset),
done AS (SELECT DISTINCT path FROM object_avus WHERE attr = 'ingest_complete' AND value = 'yes'),
files AS (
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
         CASE WHEN o.path IS NULL THEN 'copy'
              WHEN coalesce(sha256(v.content) = o.dst_sha256, false) THEN 'skip' ELSE 'replace' END AS action
  FROM verdict v LEFT JOIN objects o ON o.path = '/arch/home/seq/' || regexp_extract(v.dataset, '[^/]*$') || '/' || v.rel_path
  WHERE v.included),
gates AS (
SELECT r.dataset,
       CASE WHEN c.collision THEN 'collision'
            WHEN NOT regexp_matches(r.name, '(?i)^(?:\d{6}_.*$)') THEN 'name'
            WHEN f.flag_mtime IS NULL THEN 'no_flag'
            WHEN 1711929600 - f.flag_mtime < 3600 THEN 'flag_too_new'
            WHEN coalesce(t.ts_missing, false) THEN 'ts_missing'
            WHEN coalesce(t.ts_invalid, false) THEN 'ts_invalid'
            WHEN coalesce(t.ts_too_new, false) THEN 'ts_too_new'
            WHEN d.path IS NOT NULL THEN 'complete'
            ELSE 'ready' END AS status
FROM runs r JOIN coll c USING (dataset) JOIN flag f USING (dataset) JOIN age a USING (dataset)
LEFT JOIN tss t USING (dataset) LEFT JOIN done d ON d.path = '/arch/home/seq/' || r.name
),
moving AS (SELECT p.* FROM plan p JOIN gates g ON g.dataset = p.dataset AND g.status = 'ready'
           WHERE p.action IN ('copy', 'replace')),
per_run AS (SELECT dataset, count(*) AS planned, count(*) FILTER (WHERE NOT has_bytes) AS failed,
                   coalesce(sum(size) FILTER (WHERE has_bytes), 0) AS bytes
            FROM moving GROUP BY dataset)
SELECT g.dataset,
       CASE WHEN g.status <> 'ready' THEN g.status WHEN coalesce(p.failed, 0) = 0 THEN 'success' ELSE 'failed' END AS status,
       coalesce(p.planned, 0)::BIGINT AS planned, coalesce(p.failed, 0)::BIGINT AS failed, coalesce(p.bytes, 0)::BIGINT AS bytes
FROM gates g LEFT JOIN per_run p USING (dataset)
