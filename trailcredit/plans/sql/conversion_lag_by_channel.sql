SELECT ch[1] AS first_channel, count(*)::BIGINT AS journeys, avg(hr[1])::DOUBLE AS mean_lag_hours,
       max(hr[1])::BIGINT AS max_lag_hours, avg(len(ch))::DOUBLE AS mean_steps
FROM valid GROUP BY 1
