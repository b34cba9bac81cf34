-- Transfer plan driven by usable manifests: every entry of the located manifest of a run whose manifest is ok,
-- kept by the manifest excludes and manifest_default rules, with missing_source, copy, skip or replace.
WITH parsed AS (
  SELECT manifest_path, dataset, pos, rel_path, sha256, error, 'text' AS format FROM (
    WITH m AS (SELECT manifest_path, dataset, string_split(body, chr(10)) AS pieces
               FROM manifest_files WHERE lower(format) = 'text' AND body IS NOT NULL),
    l AS (SELECT manifest_path, dataset, pieces, unnest(generate_series(0, len(pieces) - 1)) AS pos FROM m),
    k AS (SELECT manifest_path, dataset, pos, regexp_replace(pieces[pos + 1], '\s+$', '') AS line FROM l
          WHERE NOT (pos = len(pieces) - 1 AND pieces[pos + 1] = '')),
    p AS (SELECT *, string_split(line, '  ') AS parts FROM k),
    q AS (SELECT manifest_path, dataset, pos,
                 len(parts) = 2 AND parts[1] <> '' AND parts[2] <> '' AS ok,
                 lower(parts[1]) AS digest,
                 regexp_replace(replace(parts[2], '\', '/'), '^(\./)+', '') AS path
          FROM p)
    SELECT manifest_path, dataset, pos::BIGINT AS pos,
           CASE WHEN ok THEN path END AS rel_path,
           CASE WHEN ok THEN digest END AS sha256,
           CASE WHEN NOT ok THEN 'bad_line'
                WHEN starts_with(path, '/') OR regexp_matches(path, '(^|/)\.\.(/|$)') THEN 'unsafe_path' END AS error
    FROM q
  )
  UNION ALL
  SELECT manifest_path, dataset, pos, rel_path, sha256, error, 'json' AS format FROM (
    WITH m AS (
      SELECT manifest_path, dataset, body,
             CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' ELSE false END AS is_object
      FROM manifest_files WHERE lower(format) = 'json' AND body IS NOT NULL),
    docs AS (
      SELECT manifest_path, dataset, body::JSON AS doc, json_extract_string(body::JSON, '$.checksum_encoding') AS enc
      FROM m WHERE is_object AND json_type(json_extract(body::JSON, '$.objects')) = 'ARRAY'),
    items AS (
      SELECT manifest_path, dataset, enc, i AS pos, json_extract(doc, '$.objects[' || i || ']') AS item
      FROM (SELECT *, unnest(range(json_array_length(json_extract(doc, '$.objects'))::BIGINT)) AS i FROM docs)),
    objects AS (
      SELECT manifest_path, dataset, pos,
             regexp_replace(replace(json_extract_string(item, '$.path'), '\', '/'), '^(\./)+', '') AS rel_path,
             json_extract_string(item, '$.checksum') AS checksum, enc
      FROM items WHERE json_extract_string(item, '$.type') = 'dataobject'),
    decoded AS (
      SELECT *, regexp_replace(checksum, '[^A-Za-z0-9+/=]', '', 'g') AS b64 FROM objects)
    SELECT manifest_path, dataset, -1::BIGINT AS pos, NULL::VARCHAR AS rel_path, NULL::VARCHAR AS sha256, 'malformed' AS error
    FROM m WHERE NOT is_object
    UNION ALL
    SELECT manifest_path, dataset, pos::BIGINT, rel_path,
           CASE WHEN enc = 'base64'
                THEN CASE WHEN regexp_matches(b64, '^[A-Za-z0-9+/]*={0,2}$') AND length(b64) % 4 = 0
                          THEN nullif(lower(hex(try(from_base64(b64)))), '') END
                ELSE lower(checksum) END AS sha256,
           NULL::VARCHAR AS error
    FROM decoded
  )
  UNION ALL
  SELECT manifest_path, dataset, sample_pos * 4294967296 + pair_pos AS pos, rel_path, sha256, error, 'samples' AS format FROM (
    WITH m AS (
      SELECT manifest_path, dataset, body,
             CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' ELSE false END AS is_object
      FROM manifest_files WHERE lower(format) = 'samples' AND body IS NOT NULL),
    docs AS (
      SELECT manifest_path, dataset, body::JSON AS doc
      FROM m WHERE is_object AND json_type(json_extract(body::JSON, '$.samples')) = 'ARRAY'),
    samples AS (
      SELECT manifest_path, dataset, i AS sample_pos, json_extract(doc, '$.samples[' || i || ']') AS sample
      FROM (SELECT *, unnest(range(json_array_length(json_extract(doc, '$.samples'))::BIGINT)) AS i FROM docs)),
    with_pairs AS (
      SELECT * FROM samples WHERE json_type(json_extract(sample, '$.pairs')) = 'ARRAY'),
    pairs AS (
      SELECT manifest_path, dataset, sample_pos, sample, j AS pair_pos, json_extract(sample, '$.pairs[' || j || ']') AS pair
      FROM (SELECT *, unnest(range(json_array_length(json_extract(sample, '$.pairs'))::BIGINT)) AS j FROM with_pairs)),
    fields AS (
      SELECT *, json_extract_string(pair, '$.path') AS folder, json_extract_string(pair, '$.filename') AS filename,
             json_extract_string(sample, '$.flowcellid') AS flowcell FROM pairs)
    SELECT manifest_path, dataset, -1::BIGINT AS sample_pos, -1::BIGINT AS pair_pos, NULL::VARCHAR AS samplename,
           NULL::DOUBLE AS read, NULL::VARCHAR AS rel_path, NULL::VARCHAR AS sha256, 'malformed' AS error
    FROM m WHERE NOT is_object
    UNION ALL
    SELECT manifest_path, dataset, sample_pos::BIGINT, pair_pos::BIGINT,
           json_extract_string(sample, '$.samplename') AS samplename,
           TRY_CAST(json_extract_string(pair, '$.read') AS DOUBLE) AS read,
           replace(CASE WHEN folder IS NULL THEN 'raw_sequences/' || flowcell || '/' || filename
                        ELSE folder || CASE WHEN ends_with(folder, '/') THEN '' ELSE '/' END || filename END, '\', '/') AS rel_path,
           lower(json_extract_string(pair, '$.checksum')) AS sha256,
           NULL::VARCHAR AS error
    FROM fields
  )
  UNION ALL
  SELECT manifest_path, dataset, -1 AS pos, substr(manifest_path, length(dataset) + 2) AS rel_path,
         NULL AS sha256, NULL AS error, lower(format) AS format
  FROM manifest_files
  WHERE lower(format) IN ('text', 'json', 'samples') AND body IS NOT NULL AND starts_with(manifest_path, dataset || '/')
),
rejected AS (
  SELECT DISTINCT manifest_path, dataset FROM parsed WHERE error IS NOT NULL
  UNION
  SELECT manifest_path, dataset FROM parsed WHERE error IS NULL AND format <> 'text'
  GROUP BY manifest_path, dataset, rel_path HAVING count(*) > 1
),
entries AS (
  SELECT manifest_path, dataset, rel_path, format, arg_max_null(sha256, pos) AS sha256, max(pos) >= 0 AS listed
  FROM parsed p
  WHERE error IS NULL
    AND NOT EXISTS (SELECT 1 FROM rejected r WHERE r.manifest_path = p.manifest_path AND r.dataset = p.dataset)
  GROUP BY manifest_path, dataset, rel_path, format
),
accepted AS (
  SELECT DISTINCT manifest_path, dataset FROM manifest_files m
  WHERE lower(format) IN ('text', 'json', 'samples') AND body IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM rejected r WHERE r.manifest_path = m.manifest_path AND r.dataset = m.dataset)
),
with_entry AS (
  SELECT manifest_path, dataset, rel_path, sha256, 'ok' AS status FROM entries
  UNION ALL
  SELECT manifest_path, dataset, NULL, NULL, 'empty' FROM accepted a
  WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.manifest_path = a.manifest_path AND e.dataset = a.dataset)
),
located AS (
  WITH runs AS (SELECT DISTINCT dataset FROM src_entries WHERE rel_path = '.'),
  m AS (SELECT dataset, rel_path, bool_and(readable) AS readable FROM src_entries
        WHERE NOT is_dir AND regexp_matches(rel_path, '^sha256sums[^/]*\.txt$') GROUP BY dataset, rel_path),
  c AS (SELECT dataset, count(*) AS n, min(rel_path) AS rel_path, bool_and(readable) AS readable FROM m GROUP BY dataset)
  SELECT r.dataset,
         CASE WHEN coalesce(c.n, 0) = 0 THEN 'missing' WHEN c.n > 1 THEN 'ambiguous' WHEN NOT c.readable THEN 'unreadable' ELSE 'ok' END AS status,
         CASE WHEN c.n = 1 AND c.readable THEN r.dataset || '/' || c.rel_path END AS manifest_path
  FROM runs r LEFT JOIN c USING (dataset)
),
lines AS (
  SELECT manifest_path, dataset, bool_or(error = 'unsafe_path') AS unsafe, bool_or(error = 'bad_line') AS bad
  FROM parsed WHERE format = 'text' GROUP BY manifest_path, dataset),
counts AS (
  SELECT manifest_path, dataset, count(*) FILTER (WHERE status = 'ok') AS entries,
         bool_or(status = 'empty') AS empty FROM with_entry GROUP BY manifest_path, dataset),
missing AS (
  SELECT manifest_path, dataset, count(*) AS missing_sources FROM entries e
  WHERE listed AND NOT EXISTS (SELECT 1 FROM src_entries s WHERE NOT s.is_dir AND s.dataset = e.dataset
                                                        AND s.rel_path = e.rel_path)
  GROUP BY manifest_path, dataset),
known AS (SELECT DISTINCT manifest_path, dataset, body IS NOT NULL AS has_body FROM manifest_files),
judged AS (
  SELECT l.dataset,
         CASE WHEN l.status <> 'ok' THEN l.status
              WHEN NOT coalesce(k.has_body, false) THEN 'unreadable'
              WHEN coalesce(t.unsafe, false) THEN 'unsafe_path'
              WHEN coalesce(t.bad, false) OR c.manifest_path IS NULL THEN 'invalid'
              WHEN c.empty THEN 'empty' ELSE 'ok' END AS status,
         c.entries, m.missing_sources
  FROM located l
  LEFT JOIN known k ON k.manifest_path = l.manifest_path AND k.dataset = l.dataset
  LEFT JOIN lines t ON t.manifest_path = l.manifest_path AND t.dataset = l.dataset
  LEFT JOIN counts c ON c.manifest_path = l.manifest_path AND c.dataset = l.dataset
  LEFT JOIN missing m ON m.manifest_path = l.manifest_path AND m.dataset = l.dataset),
usable AS (SELECT l.dataset, l.manifest_path FROM located l JOIN judged j ON j.dataset = l.dataset WHERE j.status = 'ok'),
listed AS (SELECT w.dataset, w.rel_path, w.sha256 FROM with_entry w
           JOIN usable u ON u.dataset = w.dataset AND u.manifest_path = w.manifest_path WHERE w.status = 'ok'),
r AS (SELECT pos, include, rtrim(dir, '/') AS d, file_regex FROM path_rules WHERE rule_set = 'manifest_default'),
fp AS (SELECT f.*, CASE WHEN strpos(f.rel_path, '/') > 0 THEN regexp_extract(f.rel_path, '^(.*)/[^/]*$', 1) ELSE '' END AS parent,
              regexp_extract(f.rel_path, '[^/]*$') AS fname
       FROM listed f
       WHERE NOT regexp_matches(f.rel_path, '(?i)^(?:tmp)') AND NOT regexp_matches(f.rel_path, '(?i)^(?:.*\._COPYING_)')),
dv AS (SELECT fp.dataset, fp.rel_path, r.include,
              row_number() OVER (PARTITION BY fp.dataset, fp.rel_path ORDER BY length(r.d) DESC, r.pos) AS rn
       FROM fp JOIN r ON r.file_regex IS NULL AND (r.d = '' OR fp.parent = r.d OR starts_with(fp.parent, r.d || '/'))),
fm AS (SELECT fp.dataset, fp.rel_path, bool_or(NOT r.include) AS has_exclude, bool_or(r.include) AS has_include
       FROM fp JOIN r ON r.file_regex IS NOT NULL AND r.d = fp.parent AND regexp_matches(fp.fname, '(?i)^(?:' || r.file_regex || ')')
       GROUP BY fp.dataset, fp.rel_path),
kept AS (SELECT fp.* FROM fp
         LEFT JOIN dv ON dv.dataset = fp.dataset AND dv.rel_path = fp.rel_path AND dv.rn = 1
         LEFT JOIN fm ON fm.dataset = fp.dataset AND fm.rel_path = fp.rel_path
         WHERE CASE WHEN fm.has_exclude THEN false WHEN fm.has_include THEN true ELSE coalesce(dv.include, true) END),
files AS (
  SELECT dataset, rel_path, sha256(content) AS content_sha256 FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, rel_path ORDER BY mtime DESC NULLS LAST, size DESC NULLS LAST,
                                 readable DESC, sha256(content) DESC NULLS LAST) AS rn
    FROM src_entries WHERE NOT is_dir) WHERE rn = 1),
objects AS (
  SELECT path, coalesce(CASE WHEN regexp_matches(b64, '^[A-Za-z0-9+/]*={0,2}$') AND length(b64) % 4 = 0
                             THEN nullif(lower(hex(try(from_base64(b64)))), '') END, sha256(content)) AS dst_sha256
  FROM (SELECT DISTINCT ON (collection, name) collection || '/' || name AS path, content,
               CASE WHEN strpos(checksum, ':') > 0
                    THEN regexp_replace(substr(checksum, strpos(checksum, ':') + 1), '[^A-Za-z0-9+/=]', '', 'g') END AS b64
        FROM arch_objects)),
planned AS (
  SELECT k.dataset, k.rel_path, '/arch/home/seq/' || regexp_extract(k.dataset, '[^/]*$') || '/' || k.rel_path AS dst_path,
         f.rel_path IS NOT NULL AS present, coalesce(k.sha256, f.content_sha256) AS src_sha256
  FROM kept k LEFT JOIN files f ON f.dataset = k.dataset AND f.rel_path = k.rel_path)
SELECT p.dataset, p.rel_path, p.dst_path,
       CASE WHEN NOT p.present THEN 'missing_source' WHEN o.path IS NULL THEN 'copy'
            WHEN coalesce(p.src_sha256 = o.dst_sha256, false) THEN 'skip' ELSE 'replace' END AS action
FROM planned p LEFT JOIN objects o ON o.path = p.dst_path
