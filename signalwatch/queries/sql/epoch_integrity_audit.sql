SELECT receiver_id, time, count(*) AS n_rows, count(DISTINCT channel) AS n_channels,
       count(DISTINCT spoofed) AS n_labels, count(DISTINCT nullif(rx_time, 0)) AS n_clocks
FROM {typed_rows}
WHERE NOT is_startup
GROUP BY receiver_id, time
HAVING n_rows != 8 OR n_channels != 8 OR n_labels > 1 OR n_clocks > 1
