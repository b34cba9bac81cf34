-- Runs named like 240212_NV01_0421_B..., ignoring case.
WITH runs AS (
  SELECT dataset, regexp_extract(dataset, '[^/]*$') AS name
  FROM (SELECT dataset, bool_and(readable) AS ok FROM src_entries WHERE rel_path = '.' GROUP BY dataset)
  WHERE ok AND ((starts_with(dataset, '/mnt/seq/') AND len(string_split(substr(dataset, 10), '/')) = 2)
             OR (starts_with(dataset, '/data/ext/') AND len(string_split(substr(dataset, 11), '/')) = 2)))
SELECT dataset, name FROM runs WHERE regexp_matches(name, '(?i)^(?:\d{6}_nv0[12]_\d+_[ab].*$)')
