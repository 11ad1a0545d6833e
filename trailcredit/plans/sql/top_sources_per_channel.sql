, source_pairs AS (
  SELECT channel, source, medium, count(session_id)::BIGINT AS sessions, sum(conversions)::BIGINT AS conversions,
         coalesce(sum(conversion_value), 0)::DOUBLE AS conversion_value
  FROM chans GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel
                               ORDER BY sessions DESC, conversions DESC, source ASC NULLS FIRST, medium ASC NULLS FIRST) AS rank
  FROM source_pairs
)
SELECT channel, CAST(rank AS INTEGER) AS rank, source, medium, sessions, conversions, conversion_value
FROM ranked WHERE rank <= 5
