-- Files on which the change feed and the source listing disagree.
WITH announced AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, rel_path ORDER BY event_time DESC, event_id DESC) AS rn
                 FROM fs_events WHERE kind = 'close' AND dataset IS NOT NULL AND rel_path IS NOT NULL) WHERE rn = 1),
listed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, rel_path ORDER BY mtime DESC NULLS LAST, size DESC NULLS LAST) AS rn
                 FROM src_entries WHERE NOT is_dir AND dataset IN (SELECT dataset FROM announced)) WHERE rn = 1),
compared AS (
  SELECT coalesce(l.dataset, a.dataset) AS dataset, coalesce(l.rel_path, a.rel_path) AS rel_path, a.event_time AS announced_at,
         CASE WHEN a.dataset IS NULL THEN 'unannounced' WHEN l.dataset IS NULL THEN 'vanished'
              WHEN l.size <> a.size OR l.mtime > floor(epoch_us(a.event_time) / 1e6) THEN 'changed' END AS finding
  FROM listed l FULL JOIN announced a ON l.dataset = a.dataset AND l.rel_path = a.rel_path)
SELECT dataset, rel_path, finding, announced_at FROM compared WHERE finding IS NOT NULL
