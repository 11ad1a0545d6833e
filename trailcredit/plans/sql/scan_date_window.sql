-- Rows per shard of the shards from {lo} to {hi}, by shard suffix only (DuckDB).
SELECT CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS shard_date, count(*)::BIGINT AS rows
FROM web_events
WHERE CAST(try_strptime(event_date, '%Y%m%d') AS DATE) BETWEEN DATE '{lo}' AND DATE '{hi}'
GROUP BY 1
