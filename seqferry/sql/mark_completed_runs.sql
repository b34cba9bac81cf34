-- Attribute rows on the archive roots of runs whose last transfer succeeded, after the rendered
-- standard attributes were set there.
WITH rows AS (SELECT DISTINCT * FROM copy_results),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, dataset, rel_path
                                                  ORDER BY round DESC, finished_at DESC, bytes DESC NULLS LAST, status DESC, error DESC NULLS LAST) AS rn FROM rows) WHERE rn = 1),
ok AS (SELECT max(dataset) AS dataset FROM (SELECT run_id, dataset FROM last GROUP BY run_id, dataset
                                     HAVING count(*) FILTER (WHERE status IN ('failed', 'deferred')) = 0)
       GROUP BY regexp_extract(dataset, '[^/]*$')),
tpl AS (SELECT attr, coalesce(max(value) FILTER (WHERE kind = 'override'), max(value) FILTER (WHERE kind = 'default')) AS template
        FROM attr_templates WHERE profile = 'standard' GROUP BY attr),
upd AS (SELECT '/arch/home/seq/' || regexp_extract(dataset, '[^/]*$') AS path, dataset, attr, template FROM ok CROSS JOIN tpl),
vals AS (SELECT path, attr,
                replace(replace(replace(replace(replace(template, '%sf', regexp_extract(dataset, '[^/]*$')), '%sp', dataset),
                        '%df', regexp_extract(path, '[^/]*$')), '%dp', path), '%t', '1711929600') AS value FROM upd),
upserted AS (
SELECT path, is_dir, attr, value, units FROM (SELECT DISTINCT path, is_dir, attr, value, units FROM object_avus) a
WHERE NOT EXISTS (SELECT 1 FROM vals v WHERE v.path = a.path AND v.attr = a.attr)
UNION ALL
SELECT DISTINCT path, true, attr, value, '' FROM vals
)
SELECT DISTINCT path, attr, value, units FROM upserted
WHERE path IN (SELECT '/arch/home/seq/' || regexp_extract(dataset, '[^/]*$') FROM ok)
