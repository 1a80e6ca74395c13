SELECT row_id, receiver_id, time, doppler_velocity, timing_residual, carrier_pseudo_consistency
FROM {derived_rows}
