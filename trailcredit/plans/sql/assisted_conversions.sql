SELECT channel,
       count(*) FILTER (WHERE is_last)::BIGINT AS last_click,
       count(*) FILTER (WHERE is_assist)::BIGINT AS assisted,
       coalesce(sum(v) FILTER (WHERE is_last), 0)::DOUBLE AS last_click_value,
       coalesce(sum(v) FILTER (WHERE is_assist), 0)::DOUBLE AS assisted_value
FROM (
  SELECT c AS channel, c = ch[len(ch)] AS is_last,
         list_contains(ch[1:len(ch) - 1], c) AS is_assist,
         coalesce(conversion_value, 0) AS v
  FROM (SELECT *, unnest(list_distinct(ch)) AS c FROM valid)
)
GROUP BY 1
