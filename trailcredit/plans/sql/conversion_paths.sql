SELECT ga_client_id, journey_id,
       CAST(make_timestamp(j_start) AS DATE) AS conversion_date,
       make_timestamp(j_start) AS conversion_timestamp,
       string_agg(channel, ' > ' ORDER BY step_start, is_journey, step_id NULLS FIRST) AS path_channels,
       string_agg(CAST((j_start - step_start) // 3600000000 AS VARCHAR), ' > '
                  ORDER BY step_start, is_journey, step_id NULLS FIRST) AS path_timestamps,
       TRUE AS conversion,
       max(conversions)::BIGINT AS conversions_in_session,
       max(conversion_value) AS conversion_value{extra_columns}
FROM pairs
GROUP BY ga_client_id, journey_id, j_start
