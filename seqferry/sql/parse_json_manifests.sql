-- One row per dataobject item of every generic JSON manifest, digest as lower-case hex; malformed bodies give one error row.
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
