SELECT row_id, receiver_id, time, time_delta, pseudo_delta, pseudo_rate, residual_pd,
       doppler_phase_consistency
FROM {derived_rows}
