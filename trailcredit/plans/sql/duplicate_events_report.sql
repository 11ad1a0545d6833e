-- Exact repeated rows per shard, nested values included (DuckDB).
WITH per_row AS (SELECT *, count(*) AS copies FROM web_events GROUP BY ALL)
SELECT CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS shard_date,
       sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       (sum(copies) - count(*))::BIGINT AS extra_copies,
       coalesce(sum(copies - 1) FILTER (WHERE event_name = 'purchase'), 0)::BIGINT AS extra_purchases
FROM per_row GROUP BY 1
