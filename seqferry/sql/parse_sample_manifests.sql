-- One row per read file of every sample delivery manifest; malformed bodies give one error row.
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
