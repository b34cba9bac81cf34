-- Manifest entries plus the manifest file itself when it lies inside its run; an accepted manifest
-- left without entries gives one empty row.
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
)
SELECT * FROM with_entry
