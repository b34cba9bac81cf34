-- Runs whose archive root lacks ingest_complete = yes.
WITH runs AS (
  SELECT dataset, regexp_extract(dataset, '[^/]*$') AS name
  FROM (SELECT dataset, bool_and(readable) AS ok FROM src_entries WHERE rel_path = '.' GROUP BY dataset)
  WHERE ok AND ((starts_with(dataset, '/mnt/seq/') AND len(string_split(substr(dataset, 10), '/')) = 2)
             OR (starts_with(dataset, '/data/ext/') AND len(string_split(substr(dataset, 11), '/')) = 2)))
SELECT dataset, '/arch/home/seq/' || name AS dst_root FROM runs r
WHERE NOT EXISTS (SELECT 1 FROM object_avus a WHERE a.path = '/arch/home/seq/' || r.name
                  AND a.attr = 'ingest_complete' AND a.value = 'yes')
