-- Sessions of the shards from {lo} to {hi}, keyed by {visitor} and counting
-- {conversion_event} events as conversions, with their first eligible touch,
-- and channels of first touches under rule set {rule_set}; a prefix of the
-- session reports below (DuckDB).
WITH raw AS (
  SELECT {visitor} AS ga_client_id, event_timestamp, event_name,
         ecommerce.purchase_revenue AS revenue,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS gsid,
         lower(list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value) AS source,
         lower(list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value) AS medium,
         lower(list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value) AS campaign,
         lower(list_filter(event_params, lambda p: p.key = 'name')[1].value.string_value) AS name,
         list_filter(event_params, lambda p: p.key = 'entrances')[1].value.int_value AS entrances,
         list_filter(event_params, lambda p: p.key = 'ignore_referrer')[1].value.int_value AS ignore_referrer
  FROM web_events
  WHERE CAST(try_strptime(event_date, '%Y%m%d') AS DATE) BETWEEN DATE '{lo}' AND DATE '{hi}'
),
fields AS (
  SELECT *, ga_client_id || '.' || CAST(gsid AS VARCHAR) AS session_id,
         event_name IN ('page_view', 'user_engagement', 'scroll') AND ignore_referrer IS NULL AS eligible
  FROM raw
),
summary AS (
  SELECT ga_client_id, session_id, min(event_timestamp) AS start_us,
         first(struct_pack(ts := event_timestamp, source := source, medium := medium, campaign := campaign, name := name)
               ORDER BY event_timestamp NULLS FIRST, source NULLS FIRST, medium NULLS FIRST,
                        campaign NULLS FIRST, name NULLS FIRST, entrances NULLS FIRST)
           FILTER (WHERE eligible) AS ft,
         count(*) FILTER (WHERE event_name = '{conversion_event}')::BIGINT AS conversions,
         sum(revenue) AS conversion_value
  FROM fields GROUP BY 1, 2
),
flat AS (
  SELECT ga_client_id, session_id, start_us, ft.ts AS touch_ts, ft.source AS source, ft.medium AS medium,
         {campaign} AS campaign, ft.campaign AS touch_campaign, ft.name AS name, conversions, conversion_value
  FROM summary
),
combos AS (SELECT DISTINCT source, medium, campaign FROM flat),
tests AS (
  SELECT c.source, c.medium, c.campaign, r.rule_order, r.channel, r.clause,
         CASE WHEN r.clause IS NULL THEN TRUE
              WHEN r.field IS NULL OR r.field NOT IN ('source', 'medium', 'campaign') THEN FALSE ELSE coalesce(
           CASE r.op
             WHEN 'is_null' THEN (CASE r.field WHEN 'source' THEN c.source WHEN 'medium' THEN c.medium WHEN 'campaign' THEN c.campaign END) IS NULL
             WHEN 'equals' THEN (CASE r.field WHEN 'source' THEN c.source WHEN 'medium' THEN c.medium WHEN 'campaign' THEN c.campaign END) = r.value
             WHEN 'contains' THEN contains(CASE r.field WHEN 'source' THEN c.source WHEN 'medium' THEN c.medium WHEN 'campaign' THEN c.campaign END, r.value)
             WHEN 'starts_with' THEN starts_with(CASE r.field WHEN 'source' THEN c.source WHEN 'medium' THEN c.medium WHEN 'campaign' THEN c.campaign END, r.value)
             WHEN 'ends_with' THEN ends_with(CASE r.field WHEN 'source' THEN c.source WHEN 'medium' THEN c.medium WHEN 'campaign' THEN c.campaign END, r.value)
           END, FALSE) END AS ok
  FROM combos c CROSS JOIN (SELECT * FROM channel_rules WHERE rule_set = '{rule_set}') r
),
clauses AS (SELECT source, medium, campaign, rule_order, channel, clause, bool_or(ok) AS ok FROM tests GROUP BY ALL),
rules_ok AS (SELECT source, medium, campaign, rule_order, channel, bool_and(ok) AS ok FROM clauses GROUP BY ALL),
labelled AS (SELECT source, medium, campaign, arg_min(channel, rule_order) AS channel FROM rules_ok WHERE ok GROUP BY ALL),
chans AS (
  SELECT f.*, coalesce(l.channel, '(other)') AS channel
  FROM flat f LEFT JOIN labelled l
    ON f.source IS NOT DISTINCT FROM l.source AND f.medium IS NOT DISTINCT FROM l.medium
   AND f.campaign IS NOT DISTINCT FROM l.campaign
)
