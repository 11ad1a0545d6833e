SELECT channel, count(session_id)::BIGINT AS sessions, sum(conversions)::BIGINT AS conversions,
       coalesce(sum(conversion_value), 0)::DOUBLE AS conversion_value
FROM chans GROUP BY 1
