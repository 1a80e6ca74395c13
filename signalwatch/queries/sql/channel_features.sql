SELECT coalesce(COLUMNS(*), 0)
FROM (SELECT row_id, receiver_id, time, channel, prn, carrier_doppler_hz, pseudorange_m, rx_time, tow,
             carrier_phase, ec, lc, pc, pip, pqp, tcd, cn0, pseudo_zero_flag, spoofed,
             correlator_symmetry, correlator_distortion, prompt_balance, pip_pqp_ratio, pc_magnitude,
             ec_lc_ratio, el_power_ratio, residual_pd, timing_residual, carrier_pseudo_consistency,
             doppler_phase_consistency, pseudo_rate, doppler_velocity, phase_jump, tcd_jump,
             real_pseudo_jump, pseudo_rate_accel, tow_jump, carrier_doppler_hz_roll_std, cn0_roll_std,
             pseudorange_m_roll_std, carrier_doppler_hz_diff, cn0_diff, pseudorange_m_diff, cn0_dev,
             doppler_dev, pseudo_dev, time_delta, pseudo_delta, is_gap,
             COLUMNS('_(mean|std)_time$'), prn_count
      FROM {compared_rows})
