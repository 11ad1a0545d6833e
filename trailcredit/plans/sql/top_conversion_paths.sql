SELECT CAST(row_number() OVER (ORDER BY journeys DESC, path ASC) AS INTEGER) AS rank,
       path, journeys, conversions, conversion_value, steps
FROM (
  SELECT array_to_string(ch, ' > ') AS path,
         count(*)::BIGINT AS journeys,
         sum(conversions_in_session)::BIGINT AS conversions,
         sum(coalesce(conversion_value, 0))::DOUBLE AS conversion_value,
         max(len(ch))::INTEGER AS steps
  FROM valid GROUP BY 1
)
ORDER BY journeys DESC, path ASC
LIMIT 20
