-- Rows and purchases per shard and days between the UTC-5 local day of the
-- event and its shard (DuckDB).
SELECT CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS shard_date,
       CAST(date_diff('day', CAST(make_timestamp(event_timestamp - 18000000000) AS DATE),
                      CAST(try_strptime(event_date, '%Y%m%d') AS DATE)) AS INTEGER) AS lag_days,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE event_name = 'purchase')::BIGINT AS purchases
FROM web_events GROUP BY 1, 2
