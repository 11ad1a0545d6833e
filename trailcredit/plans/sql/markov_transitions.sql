SELECT from_state, to_state, transitions,
       transitions / sum(transitions) OVER (PARTITION BY from_state) AS probability
FROM (
  SELECT s[i] AS from_state, s[i + 1] AS to_state, count(*)::BIGINT AS transitions
  FROM (
    SELECT s, unnest(range(1, len(s))) AS i
    FROM (SELECT list_concat(['(start)'], ch, [CASE WHEN conversion THEN '(conversion)' ELSE '(null)' END]) AS s
          FROM checked WHERE reason IS NULL)
  )
  WHERE s[i] <> s[i + 1]
  GROUP BY 1, 2
)
