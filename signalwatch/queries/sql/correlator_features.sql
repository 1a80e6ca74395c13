SELECT row_id, receiver_id, time, correlator_symmetry, correlator_distortion, prompt_balance,
       pip_pqp_ratio, pc_magnitude, ec_lc_ratio, el_power_ratio
FROM {derived_rows}
