SELECT ga_client_id, journey_id,
       CAST(row_number() OVER (PARTITION BY ga_client_id, journey_id
                               ORDER BY step_start, is_journey, step_id NULLS FIRST) AS INTEGER) AS step_index,
       step_id AS step_session_id,
       make_timestamp(step_start) AS step_start,
       channel,
       ((j_start - step_start) // 3600000000)::BIGINT AS hours
FROM pairs
