SELECT coalesce(reason, 'ok') AS reason,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE conversion)::BIGINT AS converting,
       coalesce(sum(conversion_value), 0)::DOUBLE AS value,
       (SELECT count(*) FROM path_exports)::BIGINT AS input_rows,
       ((SELECT count(*) FROM path_exports) - (SELECT count(*) FROM checked))::BIGINT AS repeated_rows
FROM checked
GROUP BY 1
