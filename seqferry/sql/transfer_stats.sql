-- Progress and throughput per transfer run.
WITH rows AS (SELECT DISTINCT * FROM copy_results),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, dataset, rel_path
                                                  ORDER BY round DESC, finished_at DESC, bytes DESC NULLS LAST, status DESC, error DESC NULLS LAST) AS rn FROM rows) WHERE rn = 1),
span AS (SELECT run_id, greatest(1.0, epoch(max(finished_at)) - epoch(min(finished_at))) AS elapsed_s FROM rows GROUP BY run_id),
c AS (SELECT run_id, count(*)::BIGINT AS planned,
             count(*) FILTER (WHERE status IN ('copied', 'unchanged'))::BIGINT AS handled,
             count(*) FILTER (WHERE status = 'failed')::BIGINT AS errors,
             coalesce(sum(bytes) FILTER (WHERE status IN ('copied', 'unchanged')), 0)::BIGINT AS bytes
      FROM last GROUP BY run_id)
SELECT run_id, planned, handled, errors, planned - handled - errors AS pending, bytes, elapsed_s,
       handled / elapsed_s AS files_per_s, bytes / 1048576.0 / elapsed_s AS mib_per_s,
       CASE WHEN handled = 0 THEN 0.0 ELSE bytes / 1024.0 / handled END AS mean_kib,
       CASE WHEN handled = 0 THEN 0.0 ELSE (planned - handled - errors) / (handled / elapsed_s) END AS time_left_s
FROM c JOIN span USING (run_id)
