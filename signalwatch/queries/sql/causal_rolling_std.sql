SELECT row_id, receiver_id, time, carrier_doppler_hz_roll_std, cn0_roll_std, pseudorange_m_roll_std
FROM {derived_rows}
