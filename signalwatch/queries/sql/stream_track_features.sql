SELECT row_id, receiver_id, time, time_delta, pseudo_rate, residual_pd, doppler_phase_consistency,
       carrier_doppler_hz_roll_std, cn0_roll_std, pseudorange_m_roll_std, is_gap, real_pseudo_jump
FROM {derived_rows:field_log}
