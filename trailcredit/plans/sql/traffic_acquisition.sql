SELECT source, medium, touch_campaign AS campaign, name,
       count(session_id)::BIGINT AS sessions, sum(conversions)::BIGINT AS conversions,
       coalesce(sum(conversion_value), 0)::DOUBLE AS conversion_value
FROM flat GROUP BY 1, 2, 3, 4
