-- Exported journeys with their validity and reason, one row per distinct
-- input row; a prefix of the journey reports below (DuckDB).
WITH src AS (
  SELECT DISTINCT journey_id, conversion_date, conversion_timestamp, path_channels,
         path_timestamps, conversion, conversions_in_session, conversion_value
  FROM path_exports
),
split AS (
  SELECT *, string_split(path_channels, ' > ') AS ch, string_split(path_timestamps, ' > ') AS hp,
         count(*) OVER (PARTITION BY journey_id) AS copies
  FROM src
),
typed AS (
  SELECT *, list_transform(hp, lambda x: TRY_CAST(x AS BIGINT)) AS hr FROM split
),
checked AS (
  SELECT *, CASE
    WHEN journey_id IS NULL THEN 'null_id'
    WHEN len(ch) <> len(hp) THEN 'count_mismatch'
    WHEN list_bool_or(list_transform(ch, lambda c: c = '' OR regexp_matches(c, '\p{Lu}') OR regexp_matches(c, '^\s|\s$'))) THEN 'bad_channel'
    WHEN list_bool_or(list_transform(hp, lambda x: NOT regexp_full_match(x, '[0-9]+')))
      OR list_bool_or(list_transform(hr, lambda x: x IS NULL))
      OR list_bool_or(list_transform(range(1, len(hr)), lambda i: hr[i + 1] > hr[i]))
      OR hr[len(hr)] <> 0 THEN 'bad_hours'
    WHEN copies > 1 THEN 'conflict'
  END AS reason
  FROM typed
),
valid AS (
  SELECT * FROM checked WHERE reason IS NULL AND conversion
)
