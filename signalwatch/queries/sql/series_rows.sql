SELECT *,
       row_number() OVER series AS series_pos,
       abs(cn0 - lag(cn0) OVER series) AS jump,
       tow - rx_time AS tow_rx_diff,
       pseudorange_m / 299792458 AS expected_propagation,
       tow_rx_diff - expected_propagation AS timing_residual
FROM {typed_rows}
WHERE NOT is_startup AND prn IS NOT NULL
WINDOW series AS (PARTITION BY receiver_id, prn ORDER BY time, row_id)
