-- Clean rows with every derived feature, before any null is filled.
WITH changes AS (
    SELECT * EXCLUDE (is_startup, is_clean),
           rx_time - lag(rx_time) OVER track AS time_delta,
           pseudorange_m - lag(pseudorange_m) OVER track AS pseudo_delta,
           carrier_phase - lag(carrier_phase) OVER track AS phase_delta,
           CASE WHEN abs(time_delta) > 1e-6 THEN pseudo_delta / time_delta ELSE 0 END AS pseudo_rate,
           coalesce(carrier_doppler_hz - lag(carrier_doppler_hz) OVER track, 0) AS carrier_doppler_hz_diff,
           coalesce(cn0 - lag(cn0) OVER track, 0) AS cn0_diff,
           coalesce(pseudo_delta, 0) AS pseudorange_m_diff,
           coalesce(abs(phase_delta), 0) AS phase_jump,
           coalesce(abs(tcd - lag(tcd) OVER track), 0) AS tcd_jump,
           coalesce(abs(tow - lag(tow) OVER track - time_delta), 0) AS tow_jump
    FROM {typed_rows}
    WHERE is_clean
    WINDOW track AS (PARTITION BY receiver_id, split, prn, CASE WHEN prn IS NULL THEN row_id END
                     ORDER BY rx_time NULLS LAST, row_id)
)
SELECT * EXCLUDE (phase_delta),
       (ec - lc) / nullif(pc + 1e-9, 0) AS correlator_symmetry,
       abs(ec - lc) / nullif(pc + 1e-6, 0) AS correlator_distortion,
       pc / nullif(ec + lc + 1e-6, 0) AS prompt_balance,
       pip / nullif(pqp + 1e-6, 0) AS pip_pqp_ratio,
       sqrt(pip * pip + pqp * pqp) AS pc_magnitude,
       ec / nullif(lc + 1e-9, 0) AS ec_lc_ratio,
       (ec * ec + lc * lc) / (pc * pc + 1e-9) AS el_power_ratio,
       299792458 / 1575420000 * carrier_doppler_hz AS doppler_velocity,
       abs(tow - rx_time - pseudorange_m / 299792458) AS timing_residual,
       abs(carrier_phase * (299792458 / 1575420000) - pseudorange_m) AS carrier_pseudo_consistency,
       abs(pseudo_rate + doppler_velocity) AS residual_pd,
       coalesce(abs(phase_delta / nullif(time_delta, 0) - carrier_doppler_hz), 0) AS doppler_phase_consistency,
       coalesce(abs(pseudo_rate - lag(pseudo_rate) OVER track), 0) AS pseudo_rate_accel,
       coalesce(stddev_samp(carrier_doppler_hz) OVER past, 0) AS carrier_doppler_hz_roll_std,
       coalesce(stddev_samp(cn0) OVER past, 0) AS cn0_roll_std,
       coalesce(stddev_samp(pseudorange_m) OVER past, 0) AS pseudorange_m_roll_std,
       median(time_delta) OVER past AS typical_interval,
       CASE WHEN time_delta > 2 * typical_interval THEN 1 ELSE 0 END AS is_gap,
       abs(pseudo_delta) * (1 - is_gap) AS real_pseudo_jump
FROM changes
WINDOW track AS (PARTITION BY receiver_id, split, prn, CASE WHEN prn IS NULL THEN row_id END
                 ORDER BY rx_time NULLS LAST, row_id),
       past AS (PARTITION BY receiver_id, split, prn, CASE WHEN prn IS NULL THEN row_id END
                ORDER BY rx_time NULLS LAST, row_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
