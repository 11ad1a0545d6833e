SELECT ga_client_id, session_id, touch_ts AS event_timestamp, source, medium, touch_campaign AS campaign, name
FROM flat
