SELECT log_name, column_name, count(*) AS n_rows, count(*) - count(text) AS n_null,
       count(text) FILTER (
           column_name NOT IN ('row_id', 'receiver_id', 'received_at', 'time', 'channel')
           AND NOT (regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    AND isfinite(TRY_CAST(text AS DOUBLE)) IS TRUE)
       ) AS n_unreadable
FROM (SELECT 'train_log' AS log_name, * FROM {log_cells:train_log}
      UNION ALL
      SELECT 'field_log', * FROM {log_cells:field_log})
GROUP BY log_name, column_name
