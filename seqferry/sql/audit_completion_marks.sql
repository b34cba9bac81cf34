-- Completion marks that contradict the last transfer of a run.
WITH rows AS (SELECT DISTINCT * FROM copy_results),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, dataset, rel_path
                                                  ORDER BY round DESC, finished_at DESC, bytes DESC NULLS LAST, status DESC, error DESC NULLS LAST) AS rn FROM rows) WHERE rn = 1),
verdicts AS (SELECT run_id, dataset, count(*)::BIGINT AS files,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed,
       count(*) FILTER (WHERE status = 'deferred')::BIGINT AS deferred,
       CASE WHEN count(*) FILTER (WHERE status IN ('failed', 'deferred')) = 0 THEN 'success' ELSE 'failed' END AS verdict
FROM last GROUP BY run_id, dataset),
latest AS (SELECT dataset, run_id FROM (SELECT dataset, run_id, row_number() OVER (PARTITION BY dataset ORDER BY finished_at DESC, run_id DESC) AS rn FROM copy_results) WHERE rn = 1),
judged AS (SELECT dataset, run_id, verdict, '/arch/home/seq/' || regexp_extract(dataset, '[^/]*$') IN
             (SELECT path FROM object_avus WHERE attr = 'ingest_complete' AND value = 'yes') AS marked
           FROM latest JOIN verdicts USING (dataset, run_id))
SELECT dataset, run_id, verdict, marked,
       CASE WHEN verdict = 'success' AND NOT marked THEN 'unmarked' WHEN verdict = 'failed' AND marked THEN 'premature' ELSE 'consistent' END AS finding
FROM judged
