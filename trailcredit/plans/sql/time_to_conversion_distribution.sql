SELECT CASE WHEN hr[1] = 0 THEN '0' WHEN hr[1] <= 23 THEN '1-23' WHEN hr[1] <= 71 THEN '24-71'
            WHEN hr[1] <= 167 THEN '72-167' WHEN hr[1] <= 335 THEN '168-335'
            WHEN hr[1] <= 719 THEN '336-719' ELSE '720+' END AS bucket,
       count(*)::BIGINT AS journeys,
       sum(coalesce(conversion_value, 0))::DOUBLE AS conversion_value,
       avg(len(ch))::DOUBLE AS mean_steps
FROM valid GROUP BY 1
