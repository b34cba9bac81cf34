-- Per run, the seconds between a file's last close event and its first archived outcome since then.
WITH written AS (
  SELECT dataset, rel_path, max(event_time) AS written FROM fs_events
  WHERE kind = 'close' AND dataset IS NOT NULL AND rel_path IS NOT NULL GROUP BY ALL),
files AS (
  SELECT w.*, (SELECT min(c.finished_at) FROM copy_results c WHERE c.dataset = w.dataset AND c.rel_path = w.rel_path
               AND c.status IN ('copied', 'unchanged') AND c.finished_at >= w.written) AS archived_at FROM written w),
waits AS (
  SELECT dataset, (epoch_us(archived_at) - epoch_us(written)) / 1e6 AS wait,
         row_number() OVER (PARTITION BY dataset ORDER BY epoch_us(archived_at) - epoch_us(written)) AS place,
         count(*) OVER (PARTITION BY dataset) AS n
  FROM files WHERE archived_at IS NOT NULL),
ranks AS (SELECT dataset, median(wait) AS median_wait_s, min(wait) FILTER (100 * place >= 95 * n) AS p95_wait_s, max(wait) AS max_wait_s
          FROM waits GROUP BY dataset)
SELECT f.dataset, count(*) AS files, count(archived_at) AS archived, any_value(median_wait_s) AS median_wait_s,
       any_value(p95_wait_s) AS p95_wait_s, any_value(max_wait_s) AS max_wait_s, min(written) FILTER (archived_at IS NULL) AS oldest_waiting
FROM files f LEFT JOIN ranks r ON r.dataset = f.dataset GROUP BY f.dataset
