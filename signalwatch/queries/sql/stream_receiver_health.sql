SELECT receiver_id, make_timestamp(epoch_us(received_at) // 60000000 * 60000000) AS minute_start,
       count(*) AS rows_in,
       count(*) FILTER (is_startup) AS dropped_startup,
       count(*) FILTER (NOT is_startup AND NOT is_clean) AS dropped_signal,
       count(*) FILTER (is_clean) AS rows_out,
       count(*) FILTER (is_clean AND pseudorange_m = 0) AS zero_range_rows,
       avg(cn0) FILTER (is_clean) AS cn0_mean
FROM {typed_rows:field_log} JOIN (SELECT row_id, received_at FROM field_log) USING (row_id)
GROUP BY receiver_id, minute_start
