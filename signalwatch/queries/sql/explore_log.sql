SELECT receiver_id, prn, count(*) AS n_rows, min(time) AS first_time, max(time) AS last_time,
       avg(cn0) AS cn0_mean, avg(pseudorange_m) AS pseudorange_m_mean,
       avg(carrier_doppler_hz) AS carrier_doppler_hz_mean, avg(timing_residual) AS timing_residual_mean,
       avg((ec - lc) / nullif(pc, 0)) AS elcd_mean, count(jump_limit) AS cn0_jumps
FROM {series_rows} LEFT JOIN (SELECT row_id, jump_limit FROM {sigma_jumps}) USING (row_id)
GROUP BY receiver_id, prn
