, journeys AS (
  SELECT * FROM chans WHERE conversions > 0 AND CAST(make_timestamp(start_us) AS DATE) >= DATE '{period_lo}'
),
pairs AS (
  SELECT j.ga_client_id, j.session_id AS journey_id, j.start_us AS j_start, j.conversions, j.conversion_value,
         t.session_id AS step_id, t.start_us AS step_start, t.channel,
         t.session_id IS NOT DISTINCT FROM j.session_id AS is_journey
  FROM journeys j JOIN chans t
    ON j.ga_client_id = t.ga_client_id
   AND t.start_us BETWEEN j.start_us - {lookback} * 86400000000 AND j.start_us
  UNION ALL
  SELECT ga_client_id, session_id, start_us, conversions, conversion_value, session_id, start_us, channel, TRUE
  FROM journeys WHERE ga_client_id IS NULL
)
