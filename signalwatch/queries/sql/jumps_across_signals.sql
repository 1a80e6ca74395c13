WITH signals AS (
    SELECT row_id, receiver_id, time, prn, signal, signal_value
    FROM (SELECT *, (ec - lc) / nullif(pc, 0) AS elcd FROM {series_rows})
    UNPIVOT INCLUDE NULLS (signal_value FOR signal IN (
        carrier_doppler_hz, pseudorange_m, rx_time, tow, carrier_phase, ec, lc, pc, pip, pqp, tcd,
        cn0, timing_residual, elcd))
), jumps AS (
    SELECT *, abs(signal_value - lag(signal_value) OVER series) AS jump
    FROM signals
    WINDOW series AS (PARTITION BY receiver_id, prn, signal ORDER BY time, row_id)
)
SELECT row_id, signal, receiver_id, time, prn, signal_value, jump,
       avg(jump) OVER series + 3 * stddev_samp(jump) OVER series AS jump_limit
FROM jumps
WINDOW series AS (PARTITION BY receiver_id, prn, signal)
QUALIFY jump > jump_limit AND jump > min(jump) OVER series
