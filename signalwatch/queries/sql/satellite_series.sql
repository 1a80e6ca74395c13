SELECT row_id, receiver_id, time, prn, series_pos, cn0, pseudorange_m, carrier_doppler_hz,
       tow_rx_diff, expected_propagation, timing_residual
FROM {series_rows}
