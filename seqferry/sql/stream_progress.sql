-- Final running totals per transfer run once the whole outcome feed is read; repeated rows count once.
SELECT run_id, count(*)::BIGINT AS outcomes,
       count(*) FILTER (WHERE status = 'copied')::BIGINT AS copied,
       count(*) FILTER (WHERE status = 'unchanged')::BIGINT AS unchanged,
       count(*) FILTER (WHERE status = 'deferred')::BIGINT AS deferred,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed,
       coalesce(sum(bytes) FILTER (WHERE status IN ('copied', 'unchanged')), 0)::BIGINT AS bytes
FROM (SELECT DISTINCT * FROM copy_results)
GROUP BY run_id
