-- Files whose last outcome failed: retried in round 2, dead letters after it.
WITH rows AS (SELECT DISTINCT * FROM copy_results),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, dataset, rel_path
                                                  ORDER BY round DESC, finished_at DESC, bytes DESC NULLS LAST, status DESC, error DESC NULLS LAST) AS rn FROM rows) WHERE rn = 1)
SELECT run_id, dataset, rel_path, round::INTEGER AS last_round,
       CASE WHEN round < 2 THEN 'retry' ELSE 'dead_letter' END AS next,
       CASE WHEN round < 2 THEN round + 1 END::INTEGER AS next_round, error
FROM last WHERE status = 'failed'
