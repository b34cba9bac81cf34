-- First gate each discovered run fails, or ready: collision, name, flag file, folder age, timestamps, completion.
WITH runs AS (
  SELECT dataset, regexp_extract(dataset, '[^/]*$') AS name
  FROM (SELECT dataset, bool_and(readable) AS ok FROM src_entries WHERE rel_path = '.' GROUP BY dataset)
  WHERE ok AND ((starts_with(dataset, '/mnt/seq/') AND len(string_split(substr(dataset, 10), '/')) = 2)
             OR (starts_with(dataset, '/data/ext/') AND len(string_split(substr(dataset, 11), '/')) = 2))),
coll AS (SELECT dataset, count(*) OVER (PARTITION BY name) > 1 AS collision FROM runs),
flag AS (SELECT r.dataset, max(s.mtime)::BIGINT AS flag_mtime FROM runs r
         LEFT JOIN src_entries s ON s.dataset = r.dataset AND NOT s.is_dir AND s.rel_path = 'CopyComplete.txt'
         GROUP BY r.dataset),
age AS (SELECT r.dataset, coalesce(max(s.mtime), 0)::BIGINT AS newest FROM runs r
        LEFT JOIN src_entries s ON s.dataset = r.dataset AND NOT s.is_dir AND s.mtime IS NOT NULL GROUP BY r.dataset),
req AS (SELECT DISTINCT attr, min_age_s FROM age_gates WHERE profile = 'standard'),
vals AS (SELECT path, attr, count(DISTINCT value) AS n, min(value) AS value
         FROM (SELECT DISTINCT path, attr, value FROM object_avus) GROUP BY path, attr),
ts AS (SELECT r.dataset, v.n, v.value, q.min_age_s,
              regexp_matches(v.value, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                AND isfinite(TRY_CAST(trim(v.value) AS DOUBLE)) AS numeric
       FROM runs r CROSS JOIN req q LEFT JOIN vals v ON v.path = '/arch/home/seq/' || r.name AND v.attr = q.attr),
tss AS (SELECT dataset,
               bool_or(coalesce(n, 0) = 0) AS ts_missing,
               bool_or(coalesce(n, 0) > 0 AND (n > 1 OR NOT numeric)) AS ts_invalid,
               bool_or(n = 1 AND numeric
                       AND 1711929600 < TRY_CAST(trunc(TRY_CAST(trim(value) AS DOUBLE)) AS BIGINT) + min_age_s) AS ts_too_new
        FROM ts GROUP BY dataset),
done AS (SELECT DISTINCT path FROM object_avus WHERE attr = 'ingest_complete' AND value = 'yes')
SELECT r.dataset,
       CASE WHEN c.collision THEN 'collision'
            WHEN NOT regexp_matches(r.name, '(?i)^(?:\d{6}_.*$)') THEN 'name'
            WHEN f.flag_mtime IS NULL THEN 'no_flag'
            WHEN 1711929600 - f.flag_mtime < 3600 THEN 'flag_too_new'
            WHEN 1711929600 - a.newest < 3600 THEN 'too_new'
            WHEN 1711929600 - a.newest > 7776000 THEN 'too_old'
            WHEN coalesce(t.ts_missing, false) THEN 'ts_missing'
            WHEN coalesce(t.ts_invalid, false) THEN 'ts_invalid'
            WHEN coalesce(t.ts_too_new, false) THEN 'ts_too_new'
            WHEN d.path IS NOT NULL THEN 'complete'
            ELSE 'ready' END AS status
FROM runs r JOIN coll c USING (dataset) JOIN flag f USING (dataset) JOIN age a USING (dataset)
LEFT JOIN tss t USING (dataset) LEFT JOIN done d ON d.path = '/arch/home/seq/' || r.name
