-- The seven traffic and session parameters of every event, unchanged (DuckDB).
SELECT event_timestamp, user_pseudo_id, event_name,
       list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
       user_pseudo_id || '.' || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_id,
       list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS source,
       list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS medium,
       list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value AS campaign,
       list_filter(event_params, lambda p: p.key = 'name')[1].value.string_value AS name,
       list_filter(event_params, lambda p: p.key = 'entrances')[1].value.int_value AS entrances,
       list_filter(event_params, lambda p: p.key = 'ignore_referrer')[1].value.int_value AS ignore_referrer
FROM web_events
