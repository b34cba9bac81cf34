-- Readable runs exactly two segments below /mnt/seq or /data/ext.
WITH roots AS (SELECT dataset, bool_and(readable) AS ok FROM src_entries WHERE rel_path = '.' GROUP BY dataset)
SELECT dataset,
       CASE WHEN starts_with(dataset, '/mnt/seq/') THEN '/mnt/seq' ELSE '/data/ext' END AS root,
       regexp_extract(dataset, '[^/]*$') AS name
FROM roots
WHERE ok AND ((starts_with(dataset, '/mnt/seq/') AND len(string_split(substr(dataset, 10), '/')) = 2)
           OR (starts_with(dataset, '/data/ext/') AND len(string_split(substr(dataset, 11), '/')) = 2))
