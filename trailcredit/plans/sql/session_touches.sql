-- Every traffic touch of the shards from {lo} to {hi}, one row per
-- page_view, user_engagement or scroll event (DuckDB).
WITH raw AS (
  SELECT user_pseudo_id AS ga_client_id, event_timestamp, event_name,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS gsid,
         lower(list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value) AS source,
         lower(list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value) AS medium,
         lower(list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value) AS campaign,
         lower(list_filter(event_params, lambda p: p.key = 'name')[1].value.string_value) AS name,
         list_filter(event_params, lambda p: p.key = 'entrances')[1].value.int_value AS is_entrance,
         list_filter(event_params, lambda p: p.key = 'ignore_referrer')[1].value.int_value AS ignore_referrer
  FROM web_events
  WHERE CAST(try_strptime(event_date, '%Y%m%d') AS DATE) BETWEEN DATE '{lo}' AND DATE '{hi}'
)
SELECT ga_client_id, ga_client_id || '.' || CAST(gsid AS VARCHAR) AS session_id, event_timestamp,
       source, medium, campaign, name, is_entrance, ignore_referrer
FROM raw WHERE event_name IN ('page_view', 'user_engagement', 'scroll')
