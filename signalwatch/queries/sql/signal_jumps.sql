SELECT row_id, receiver_id, time, carrier_doppler_hz_diff, cn0_diff, pseudorange_m_diff,
       phase_jump, tcd_jump, tow_jump, pseudo_rate_accel
FROM {derived_rows}
