-- Schema violations of JSON and sample manifests, one row per distinct violation.
WITH m AS (
  SELECT manifest_path, dataset, lower(format) AS fmt, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body::JSON) = 'OBJECT' ELSE false END AS is_object
  FROM manifest_files WHERE lower(format) IN ('json', 'samples')),
docs AS (SELECT manifest_path, dataset, fmt, body::JSON AS doc FROM m WHERE is_object),
j AS (
  SELECT manifest_path, dataset, doc,
         CASE WHEN json_type(json_extract(doc, '$.objects')) = 'ARRAY' THEN json_extract(doc, '$.objects[*]') ELSE [] END AS objs
  FROM docs WHERE fmt = 'json'),
jv AS (
  SELECT manifest_path, dataset, unnest([
    CASE WHEN coalesce(json_type(json_extract(doc, '$.collection')), 'NULL') = 'NULL' THEN 'missing:collection' END,
    CASE WHEN coalesce(json_type(json_extract(doc, '$.checksum_format')), 'NULL') = 'NULL' THEN 'missing:checksum_format' END,
    CASE WHEN coalesce(json_type(json_extract(doc, '$.version')), 'NULL') = 'NULL' THEN 'missing:version' END,
    CASE WHEN coalesce(json_type(json_extract(doc, '$.checksum_encoding')), 'NULL') = 'NULL' THEN 'missing:checksum_encoding' END,
    CASE WHEN coalesce(json_type(json_extract(doc, '$.objects')), 'NULL') = 'NULL' THEN 'missing:objects' END,
    CASE WHEN json_type(json_extract(doc, '$.collection')) NOT IN ('VARCHAR', 'NULL') THEN 'type:collection' END,
    CASE WHEN json_type(json_extract(doc, '$.checksum_format')) NOT IN ('VARCHAR', 'NULL') THEN 'type:checksum_format' END,
    CASE WHEN json_type(json_extract(doc, '$.checksum_encoding')) NOT IN ('VARCHAR', 'NULL') THEN 'type:checksum_encoding' END,
    CASE WHEN json_type(json_extract(doc, '$.version')) NOT IN ('UBIGINT', 'BIGINT', 'NULL') THEN 'type:version' END,
    CASE WHEN json_type(json_extract(doc, '$.objects')) NOT IN ('ARRAY', 'NULL') THEN 'type:objects' END,
    CASE WHEN coalesce(json_type(json_extract(doc, '$.checksum_format')), 'NULL') <> 'NULL'
              AND NOT (json_type(json_extract(doc, '$.checksum_format')) = 'VARCHAR'
                       AND json_extract_string(doc, '$.checksum_format') = 'sha256') THEN 'enum:checksum_format' END,
    CASE WHEN coalesce(json_type(json_extract(doc, '$.checksum_encoding')), 'NULL') <> 'NULL'
              AND NOT (json_type(json_extract(doc, '$.checksum_encoding')) = 'VARCHAR'
                       AND json_extract_string(doc, '$.checksum_encoding') IN ('hex', 'base64')) THEN 'enum:checksum_encoding' END,
    CASE WHEN list_bool_or(list_transform(objs, lambda o: coalesce(json_type(json_extract(o, '$.path')), 'NULL') = 'NULL'))
         THEN 'missing:objects.path' END,
    CASE WHEN list_bool_or(list_transform(objs, lambda o: coalesce(json_type(json_extract(o, '$.checksum')), 'NULL') = 'NULL'))
         THEN 'missing:objects.checksum' END,
    CASE WHEN list_bool_or(list_transform(objs, lambda o: coalesce(json_type(json_extract(o, '$.type')), 'NULL') = 'NULL'))
         THEN 'missing:objects.type' END,
    CASE WHEN list_bool_or(list_transform(objs, lambda o: coalesce(json_type(json_extract(o, '$.type')), 'NULL') <> 'NULL'
              AND NOT (json_type(json_extract(o, '$.type')) = 'VARCHAR'
                       AND json_extract_string(o, '$.type') IN ('dataobject', 'collection'))))
         THEN 'enum:objects.type' END,
    CASE WHEN list_bool_or(list_transform(objs, lambda o:
              list_bool_or(list_transform(
                CASE WHEN json_type(json_extract(o, '$.metadata')) = 'ARRAY' THEN json_extract(o, '$.metadata[*]') ELSE [] END,
                lambda x: coalesce(json_type(json_extract(x, '$.attr')), 'NULL') = 'NULL'
                     OR coalesce(json_type(json_extract(x, '$.value')), 'NULL') = 'NULL'
                     OR coalesce(json_type(json_extract(x, '$.units')), 'NULL') = 'NULL'))))
         THEN 'missing:metadata' END
  ]) AS violation FROM j),
s AS (
  SELECT manifest_path, dataset, doc,
         CASE WHEN json_type(json_extract(doc, '$.samples')) = 'ARRAY' THEN json_extract(doc, '$.samples[*]') ELSE [] END AS smp
  FROM docs WHERE fmt = 'samples'),
sp AS (
  SELECT *, list_transform(smp, lambda x: CASE WHEN json_type(json_extract(x, '$.pairs')) = 'ARRAY'
                                          THEN json_extract(x, '$.pairs[*]') ELSE [] END) AS prs
  FROM s),
sv AS (
  SELECT manifest_path, dataset, unnest([
    CASE WHEN coalesce(json_type(json_extract(doc, '$.samples')), 'NULL') = 'NULL' THEN 'missing:samples' END,
    CASE WHEN list_bool_or(list_transform(smp, lambda x: coalesce(json_type(json_extract(x, '$.samplename')), 'NULL') = 'NULL')) THEN 'missing:samples.samplename' END,
    CASE WHEN list_bool_or(list_transform(smp, lambda x: coalesce(json_type(json_extract(x, '$.order')), 'NULL') = 'NULL')) THEN 'missing:samples.order' END,
    CASE WHEN list_bool_or(list_transform(smp, lambda x: coalesce(json_type(json_extract(x, '$.flowcellid')), 'NULL') = 'NULL')) THEN 'missing:samples.flowcellid' END,
    CASE WHEN list_bool_or(list_transform(smp, lambda x: coalesce(json_type(json_extract(x, '$.sequencer')), 'NULL') = 'NULL')) THEN 'missing:samples.sequencer' END,
    CASE WHEN list_bool_or(list_transform(smp, lambda x: coalesce(json_type(json_extract(x, '$.pairs')), 'NULL') = 'NULL')) THEN 'missing:samples.pairs' END,
    CASE WHEN list_bool_or(list_transform(smp, lambda x: json_type(json_extract(x, '$.pairs')) = 'ARRAY'
              AND (json_array_length(json_extract(x, '$.pairs')) < 1 OR json_array_length(json_extract(x, '$.pairs')) > 4))) THEN 'count:pairs' END,
    CASE WHEN list_bool_or(list_transform(flatten(prs), lambda p: coalesce(json_type(json_extract(p, '$.filename')), 'NULL') = 'NULL')) THEN 'missing:pairs.filename' END,
    CASE WHEN list_bool_or(list_transform(flatten(prs), lambda p: coalesce(json_type(json_extract(p, '$.checksum')), 'NULL') = 'NULL')) THEN 'missing:pairs.checksum' END,
    CASE WHEN list_bool_or(list_transform(flatten(prs), lambda p: coalesce(json_type(json_extract(p, '$.read')), 'NULL') = 'NULL')) THEN 'missing:pairs.read' END,
    CASE WHEN list_bool_or(list_transform(flatten(prs), lambda p: coalesce(contains(json_extract_string(p, '$.path'), ' '), false))) THEN 'pattern:path' END,
    CASE WHEN list_bool_or(list_transform(flatten(prs), lambda p: coalesce(contains(json_extract_string(p, '$.filename'), ' '), false))) THEN 'pattern:filename' END,
    CASE WHEN list_bool_or(list_transform(flatten(prs), lambda p: coalesce(json_type(json_extract(p, '$.checksum')), 'NULL') <> 'NULL'
              AND NOT coalesce(regexp_matches(json_extract_string(p, '$.checksum'), '^[0-9a-f]{64}$'), false))) THEN 'pattern:checksum' END,
    CASE WHEN len(list_distinct(list_transform(smp, lambda x: x::VARCHAR))) < len(smp) THEN 'unique:samples' END,
    CASE WHEN list_bool_or(list_transform(prs, lambda ps: len(list_distinct(list_transform(ps, lambda p: p::VARCHAR))) < len(ps))) THEN 'unique:pairs' END
  ]) AS violation FROM sp)
SELECT DISTINCT manifest_path, dataset, violation FROM (
  SELECT manifest_path, dataset, 'unreadable' AS violation FROM m WHERE body IS NULL
  UNION ALL SELECT manifest_path, dataset, 'malformed' FROM m WHERE body IS NOT NULL AND NOT is_object
  UNION ALL SELECT manifest_path, dataset, violation FROM jv
  UNION ALL SELECT manifest_path, dataset, violation FROM sv)
WHERE violation IS NOT NULL
