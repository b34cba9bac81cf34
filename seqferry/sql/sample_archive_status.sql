-- Read files of each delivered sample that the archive holds intact, damaged or not at all.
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
         json_extract_string(sample, '$.flowcellid') AS flowcell FROM pairs),
listed AS (
  SELECT DISTINCT dataset, json_extract_string(sample, '$.samplename') AS samplename,
         replace(CASE WHEN folder IS NULL THEN 'raw_sequences/' || flowcell || '/' || filename
                      ELSE folder || CASE WHEN ends_with(folder, '/') THEN '' ELSE '/' END || filename END, '\', '/') AS rel_path,
         lower(json_extract_string(pair, '$.checksum')) AS sha256
  FROM fields),
stored AS (SELECT DISTINCT collection || '/' || name AS path, sha256(content) AS stored_sha256 FROM arch_objects),
files AS (
  SELECT dataset, samplename, rel_path, bool_or(path IS NOT NULL) AS found, coalesce(bool_or(stored_sha256 = sha256), false) AS same
  FROM listed LEFT JOIN stored ON path = '/arch/home/seq/' || regexp_extract(dataset, '[^/]*$') || '/' || rel_path
  GROUP BY dataset, samplename, rel_path)
SELECT dataset, samplename, count(*) AS files, count(*) FILTER (same) AS intact, count(*) FILTER (found AND NOT same) AS damaged,
       count(*) FILTER (NOT found) AS missing, bool_and(same) AS complete
FROM files GROUP BY dataset, samplename
