SELECT r.*, s.* EXCLUDE (receiver_id, split, scope, rx_time),
       cn0 - cn0_mean_time AS cn0_dev,
       abs(carrier_doppler_hz - carrier_doppler_hz_mean_time) AS doppler_dev,
       abs(pseudorange_m - pseudorange_m_mean_time) AS pseudo_dev
FROM {derived_rows} r
LEFT JOIN {sections} s
  ON r.receiver_id = s.receiver_id AND r.rx_time = s.rx_time
 AND r.split IS NOT DISTINCT FROM s.split AND r.scope IS NOT DISTINCT FROM s.scope
