SELECT receiver_id, split, scope, rx_time,
       avg(cn0) AS cn0_mean_time,
       coalesce(stddev_samp(cn0), 0) AS cn0_std_time,
       avg(carrier_doppler_hz) AS carrier_doppler_hz_mean_time,
       coalesce(stddev_samp(carrier_doppler_hz), 0) AS carrier_doppler_hz_std_time,
       favg(pseudorange_m) AS pseudorange_m_mean_time,
       coalesce(stddev_samp(pseudorange_m), 0) AS pseudorange_m_std_time,
       count(prn) AS prn_count
FROM {typed_rows}
WHERE is_clean AND rx_time IS NOT NULL
GROUP BY receiver_id, split, scope, rx_time
