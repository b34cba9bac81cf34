-- Close and modify events of runs after their first CopyComplete.txt close event; repeated event ids count once.
WITH e AS (SELECT DISTINCT * FROM fs_events),
flags AS (SELECT dataset, min(event_time) AS flag_time FROM e
          WHERE kind = 'close' AND rel_path = 'CopyComplete.txt' GROUP BY dataset)
SELECT e.event_id, e.dataset, e.rel_path, e.event_time, f.flag_time
FROM e JOIN flags f ON f.dataset = e.dataset
WHERE e.kind IN ('close', 'modify') AND e.event_time > f.flag_time
