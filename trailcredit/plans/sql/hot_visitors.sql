-- The ten visitors with most events and their share of all rows (DuckDB).
WITH e AS (
  SELECT user_pseudo_id, event_name,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS gsid
  FROM web_events
),
v AS (
  SELECT user_pseudo_id, count(*)::BIGINT AS events, count(DISTINCT gsid)::BIGINT AS sessions,
         count(*) FILTER (WHERE event_name = 'purchase')::BIGINT AS purchases
  FROM e WHERE user_pseudo_id IS NOT NULL GROUP BY 1
),
r AS (SELECT *, row_number() OVER (ORDER BY events DESC, user_pseudo_id ASC) AS rank FROM v)
SELECT CAST(rank AS INTEGER) AS rank, user_pseudo_id, events, sessions, purchases,
       events::DOUBLE / (SELECT count(*) FROM web_events) AS event_share
FROM r WHERE rank <= 10
