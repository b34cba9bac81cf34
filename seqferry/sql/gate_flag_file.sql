-- Newest top-level *Complete.txt file of each run, at least a day old to pass.
WITH runs AS (
  SELECT dataset, regexp_extract(dataset, '[^/]*$') AS name
  FROM (SELECT dataset, bool_and(readable) AS ok FROM src_entries WHERE rel_path = '.' GROUP BY dataset)
  WHERE ok AND ((starts_with(dataset, '/mnt/seq/') AND len(string_split(substr(dataset, 10), '/')) = 2)
             OR (starts_with(dataset, '/data/ext/') AND len(string_split(substr(dataset, 11), '/')) = 2))),
f AS (SELECT r.dataset, max(s.mtime)::BIGINT AS flag_mtime FROM runs r
      LEFT JOIN src_entries s ON s.dataset = r.dataset AND NOT s.is_dir
                              AND regexp_matches(s.rel_path, '^([^/.][^/]*)?Complete\.txt$')
      GROUP BY r.dataset)
SELECT dataset, flag_mtime,
       CASE WHEN flag_mtime IS NULL THEN 'no_flag' WHEN 1711929600 - flag_mtime < 86400 THEN 'too_new' ELSE 'pass' END AS status
FROM f
