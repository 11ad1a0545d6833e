, numbered AS (SELECT row_number() OVER () AS rid, ch FROM valid),
steps AS (SELECT rid, ch[i] AS channel, i FROM (SELECT rid, ch, unnest(range(1, len(ch) + 1)) AS i FROM numbered)),
last_seen AS (SELECT rid, channel, max(i) AS p FROM steps GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY p DESC) AS r FROM last_seen),
coalition AS (SELECT rid, channel FROM ranked WHERE r <= 4),
sizes AS (SELECT rid, count(*) AS n FROM coalition GROUP BY 1)
SELECT channel, sum(1.0 / n)::DOUBLE AS shapley_value
FROM coalition JOIN sizes USING (rid)
GROUP BY 1
