-- Success per transfer run and dataset when no last outcome is failed or deferred.
WITH rows AS (SELECT DISTINCT * FROM copy_results),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, dataset, rel_path
                                                  ORDER BY round DESC, finished_at DESC, bytes DESC NULLS LAST, status DESC, error DESC NULLS LAST) AS rn FROM rows) WHERE rn = 1)
SELECT run_id, dataset, count(*)::BIGINT AS files,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed,
       count(*) FILTER (WHERE status = 'deferred')::BIGINT AS deferred,
       CASE WHEN count(*) FILTER (WHERE status IN ('failed', 'deferred')) = 0 THEN 'success' ELSE 'failed' END AS verdict
FROM last GROUP BY run_id, dataset
