SELECT a AS channel_a, b AS channel_b, count(*)::BIGINT AS journeys,
       sum(coalesce(conversion_value, 0))::DOUBLE AS conversion_value
FROM (
  SELECT v.journey_id, v.conversion_value, x.a, y.b
  FROM (SELECT row_number() OVER () AS rid, * FROM valid) v,
       LATERAL (SELECT unnest(list_distinct(v.ch)) AS a) x,
       LATERAL (SELECT unnest(list_distinct(v.ch)) AS b) y
  WHERE x.a < y.b
)
GROUP BY 1, 2
