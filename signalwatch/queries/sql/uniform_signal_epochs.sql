SELECT receiver_id, time,
       row_number() OVER (PARTITION BY receiver_id ORDER BY round(cn0_spread, 10), time)::INT AS place,
       satellites, cn0_spread, residual_pd[4] AS residual_pd_max, spoofed
FROM (SELECT receiver_id, time, count(DISTINCT prn) AS satellites, stddev_samp(cn0) AS cn0_spread
      FROM {clean_measurements} WHERE prn > 0 GROUP BY receiver_id, time HAVING satellites >= 4)
JOIN {epoch_features} USING (receiver_id, time)
QUALIFY place <= 10
