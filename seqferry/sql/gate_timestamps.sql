-- Each required timestamp attribute of each run: missing, invalid, too new (with wait) or ok.
WITH runs AS (
  SELECT dataset, regexp_extract(dataset, '[^/]*$') AS name
  FROM (SELECT dataset, bool_and(readable) AS ok FROM src_entries WHERE rel_path = '.' GROUP BY dataset)
  WHERE ok AND ((starts_with(dataset, '/mnt/seq/') AND len(string_split(substr(dataset, 10), '/')) = 2)
             OR (starts_with(dataset, '/data/ext/') AND len(string_split(substr(dataset, 11), '/')) = 2))),
req AS (SELECT DISTINCT attr, min_age_s FROM age_gates WHERE profile = 'standard'),
vals AS (SELECT path, attr, count(DISTINCT value) AS n, min(value) AS value FROM (SELECT DISTINCT path, attr, value FROM object_avus) GROUP BY path, attr),
j AS (SELECT r.dataset, q.attr, q.min_age_s, v.n, v.value,
             regexp_matches(v.value, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
               AND isfinite(TRY_CAST(trim(v.value) AS DOUBLE)) AS numeric
      FROM runs r CROSS JOIN req q LEFT JOIN vals v ON v.path = '/arch/home/seq/' || r.name AND v.attr = q.attr),
s AS (SELECT *, TRY_CAST(trunc(TRY_CAST(trim(value) AS DOUBLE)) AS BIGINT) + min_age_s AS due FROM j)
SELECT dataset, attr,
       CASE WHEN coalesce(n, 0) = 0 THEN 'missing' WHEN n > 1 OR NOT numeric THEN 'invalid'
            WHEN 1711929600 < due THEN 'too_new' ELSE 'ok' END AS status,
       CASE WHEN coalesce(n, 0) = 1 AND numeric AND 1711929600 < due THEN due - 1711929600 END::BIGINT AS wait_s
FROM s
