-- Rows, visitors, sessions, purchases and revenue per shard (DuckDB).
WITH e AS (
  SELECT CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS shard_date, user_pseudo_id, event_name,
         ecommerce.purchase_revenue AS revenue,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS gsid
  FROM web_events
)
SELECT shard_date, count(*)::BIGINT AS rows, count(DISTINCT user_pseudo_id)::BIGINT AS visitors,
       count(DISTINCT struct_pack(v := user_pseudo_id, s := gsid))
         FILTER (WHERE user_pseudo_id IS NOT NULL AND gsid IS NOT NULL)::BIGINT AS sessions,
       count(*) FILTER (WHERE event_name = 'purchase')::BIGINT AS purchases,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM e GROUP BY 1
