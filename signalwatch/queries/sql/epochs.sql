-- One row per epoch, with each channel feature as [mean, deviation, minimum, maximum].
WITH compared AS {compared_rows}, filled AS (
    SELECT coalesce(COLUMNS(*), 0)
    FROM (SELECT receiver_id, time, correlator_symmetry, correlator_distortion, prompt_balance,
                 pip_pqp_ratio, pc_magnitude, ec_lc_ratio, el_power_ratio, residual_pd, timing_residual,
                 carrier_pseudo_consistency, doppler_phase_consistency, pseudo_rate, doppler_velocity,
                 phase_jump, tcd_jump, real_pseudo_jump, pseudo_rate_accel, tow_jump,
                 carrier_doppler_hz_roll_std, cn0_roll_std, pseudorange_m_roll_std,
                 carrier_doppler_hz_diff, cn0_diff, pseudorange_m_diff, cn0_dev, pseudo_zero_flag,
                 doppler_dev, pseudo_dev
          FROM compared)
), summaries AS (
    SELECT receiver_id, time,
           [avg(COLUMNS(* EXCLUDE (receiver_id, time))),
            coalesce(stddev_samp(COLUMNS(* EXCLUDE (receiver_id, time))), 0),
            min(COLUMNS(* EXCLUDE (receiver_id, time))),
            max(COLUMNS(* EXCLUDE (receiver_id, time)))]
    FROM filled
    GROUP BY receiver_id, time
), first_rows AS (
    SELECT receiver_id, time, split, coalesce(COLUMNS('_(mean|std)_time$|^prn_count$'), 0),
           max(spoofed) OVER (PARTITION BY receiver_id, time) AS spoofed
    FROM compared
    QUALIFY row_number() OVER (PARTITION BY receiver_id, time
                               ORDER BY prn NULLS LAST, rx_time NULLS LAST, row_id) = 1
)
SELECT * FROM summaries JOIN first_rows USING (receiver_id, time)
