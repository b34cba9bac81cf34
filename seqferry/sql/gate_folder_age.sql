-- Age of each run's newest file against a 1 hour lower and 30 day upper bound.
WITH runs AS (
  SELECT dataset, regexp_extract(dataset, '[^/]*$') AS name
  FROM (SELECT dataset, bool_and(readable) AS ok FROM src_entries WHERE rel_path = '.' GROUP BY dataset)
  WHERE ok AND ((starts_with(dataset, '/mnt/seq/') AND len(string_split(substr(dataset, 10), '/')) = 2)
             OR (starts_with(dataset, '/data/ext/') AND len(string_split(substr(dataset, 11), '/')) = 2))),
n AS (SELECT r.dataset, coalesce(max(s.mtime), 0)::BIGINT AS newest FROM runs r
      LEFT JOIN src_entries s ON s.dataset = r.dataset AND NOT s.is_dir AND s.mtime IS NOT NULL GROUP BY r.dataset)
SELECT dataset, newest, (1711929600 - newest)::BIGINT AS age_s,
       CASE WHEN 1711929600 - newest < 3600 THEN 'too_new' WHEN 1711929600 - newest > 2592000 THEN 'too_old' ELSE 'pass' END AS status
FROM n
