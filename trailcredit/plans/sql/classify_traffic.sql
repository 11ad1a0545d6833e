-- Every distinct lower-cased (source, medium, campaign) of the touches of all
-- shards, labelled under the rule sets default, with_direct and custom (DuckDB).
WITH touches AS (
  SELECT lower(list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value) AS source,
         lower(list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value) AS medium,
         lower(list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value) AS campaign
  FROM web_events
  WHERE event_name IN ('page_view', 'user_engagement', 'scroll')
),
combos AS (SELECT DISTINCT source, medium, campaign FROM touches),
tests AS (
  SELECT c.source, c.medium, c.campaign, r.rule_set, r.rule_order, r.channel, r.clause,
         CASE WHEN r.clause IS NULL THEN TRUE
              WHEN r.field IS NULL OR r.field NOT IN ('source', 'medium', 'campaign') THEN FALSE ELSE coalesce(
           CASE r.op
             WHEN 'is_null' THEN (CASE r.field WHEN 'source' THEN c.source WHEN 'medium' THEN c.medium WHEN 'campaign' THEN c.campaign END) IS NULL
             WHEN 'equals' THEN (CASE r.field WHEN 'source' THEN c.source WHEN 'medium' THEN c.medium WHEN 'campaign' THEN c.campaign END) = r.value
             WHEN 'contains' THEN contains(CASE r.field WHEN 'source' THEN c.source WHEN 'medium' THEN c.medium WHEN 'campaign' THEN c.campaign END, r.value)
             WHEN 'starts_with' THEN starts_with(CASE r.field WHEN 'source' THEN c.source WHEN 'medium' THEN c.medium WHEN 'campaign' THEN c.campaign END, r.value)
             WHEN 'ends_with' THEN ends_with(CASE r.field WHEN 'source' THEN c.source WHEN 'medium' THEN c.medium WHEN 'campaign' THEN c.campaign END, r.value)
           END, FALSE) END AS ok
  FROM combos c CROSS JOIN (SELECT * FROM channel_rules WHERE rule_set IN ('default', 'with_direct', 'custom')) r
),
clauses AS (SELECT source, medium, campaign, rule_set, rule_order, channel, clause, bool_or(ok) AS ok FROM tests GROUP BY ALL),
rules_ok AS (SELECT source, medium, campaign, rule_set, rule_order, channel, bool_and(ok) AS ok FROM clauses GROUP BY ALL),
labelled AS (
  SELECT source, medium, campaign, rule_set, arg_min(channel, rule_order) AS channel
  FROM rules_ok WHERE ok GROUP BY ALL
),
label_of AS (
  SELECT c.source, c.medium, c.campaign, s.rule_set, coalesce(l.channel, '(other)') AS channel
  FROM combos c
  CROSS JOIN (VALUES ('default'), ('with_direct'), ('custom')) s(rule_set)
  LEFT JOIN labelled l
    ON c.source IS NOT DISTINCT FROM l.source AND c.medium IS NOT DISTINCT FROM l.medium
   AND c.campaign IS NOT DISTINCT FROM l.campaign AND s.rule_set = l.rule_set
)
SELECT source, medium, campaign,
       max(channel) FILTER (WHERE rule_set = 'default') AS channel_default,
       max(channel) FILTER (WHERE rule_set = 'with_direct') AS channel_with_direct,
       max(channel) FILTER (WHERE rule_set = 'custom') AS channel_custom
FROM label_of GROUP BY source, medium, campaign
