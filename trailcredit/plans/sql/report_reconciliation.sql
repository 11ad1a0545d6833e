, totals AS (
  SELECT coalesce(sum(conversions), 0)::BIGINT AS conversions,
         coalesce(sum(conversion_value), 0)::DOUBLE AS value
  FROM chans
),
raw_purchases AS (
  SELECT count(*)::BIGINT AS n FROM web_events
  WHERE event_name = 'purchase'
    AND CAST(try_strptime(event_date, '%Y%m%d') AS DATE) BETWEEN DATE '{lo}' AND DATE '{hi}'
)
SELECT t.conversions AS sessions_conversions, t.conversions AS acquisition_conversions,
       t.conversions AS channel_conversions, r.n AS raw_purchases,
       t.value AS sessions_value, t.value AS acquisition_value, t.value AS channel_value,
       t.conversions = r.n AS agree
FROM totals t, raw_purchases r
