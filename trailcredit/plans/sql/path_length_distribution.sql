SELECT conversion, len(ch)::INTEGER AS steps, count(*)::BIGINT AS journeys,
       sum(coalesce(conversion_value, 0))::DOUBLE AS conversion_value
FROM checked WHERE reason IS NULL
GROUP BY 1, 2
