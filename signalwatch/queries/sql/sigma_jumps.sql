SELECT row_id, receiver_id, time, prn, cn0, jump,
       avg(jump) OVER series + 3 * stddev_samp(jump) OVER series AS jump_limit
FROM {series_rows}
WINDOW series AS (PARTITION BY receiver_id, prn)
QUALIFY jump > jump_limit
