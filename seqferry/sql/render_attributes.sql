-- Standard templates per run with %sf, %sp, %df, %dp and %t replaced in that order.
WITH runs AS (
  SELECT dataset, regexp_extract(dataset, '[^/]*$') AS name
  FROM (SELECT dataset, bool_and(readable) AS ok FROM src_entries WHERE rel_path = '.' GROUP BY dataset)
  WHERE ok AND ((starts_with(dataset, '/mnt/seq/') AND len(string_split(substr(dataset, 10), '/')) = 2)
             OR (starts_with(dataset, '/data/ext/') AND len(string_split(substr(dataset, 11), '/')) = 2))),
tpl AS (SELECT attr, coalesce(max(value) FILTER (WHERE kind = 'override'), max(value) FILTER (WHERE kind = 'default')) AS template
        FROM attr_templates WHERE profile = 'standard' GROUP BY attr),
d AS (SELECT dataset, name, '/arch/home/seq/' || name AS dst_root FROM runs)
SELECT dataset, attr,
       replace(replace(replace(replace(replace(template, '%sf', name), '%sp', dataset),
               '%df', regexp_extract(dst_root, '[^/]*$')), '%dp', dst_root), '%t', '1711929600') AS value
FROM d CROSS JOIN tpl
