SELECT receiver_id, count(*) AS rows_in,
       count(*) FILTER (is_startup) AS dropped_startup,
       count(*) FILTER (NOT is_startup AND NOT is_clean) AS dropped_signal,
       count(*) FILTER (is_clean) AS rows_out,
       count(*) FILTER (is_clean AND pseudorange_m = 0) AS zero_range_rows
FROM {typed_rows}
GROUP BY receiver_id
