-- Every raw row with its text read as numbers. A log may lack the label, the split, which keeps
-- tracks and cross-sections apart, and the scope, which keeps only cross-sections apart.
WITH raw AS (
    SELECT * FROM {log}
    UNION ALL BY NAME
    SELECT NULL::VARCHAR AS spoofed, NULL::VARCHAR AS split, NULL::BIGINT AS scope WHERE false
), texts AS (
    SELECT row_id, prn, carrier_doppler_hz, pseudorange_m, rx_time, tow, carrier_phase,
           ec, lc, pc, pip, pqp, tcd, cn0, spoofed
    FROM raw
), decimals AS (
    SELECT row_id,
           TRY_CAST(regexp_extract(COLUMNS(* EXCLUDE (row_id)),
                    '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DOUBLE)
    FROM texts
), numbers AS (
    SELECT CASE WHEN isfinite(COLUMNS(*)) THEN COLUMNS(*) END FROM decimals
)
SELECT row_id, receiver_id, time,
       TRY_CAST(regexp_extract(replace(channel, 'ch', ''), '^ *([+-]?[0-9]+) *$', 1) AS INT) AS channel,
       CASE WHEN n.prn = trunc(n.prn) THEN TRY_CAST(n.prn AS INT) END AS prn,
       n.* EXCLUDE (row_id, prn, spoofed),
       CASE WHEN n.pseudorange_m = 0 THEN 1 ELSE 0 END AS pseudo_zero_flag,
       CASE WHEN trunc(n.spoofed) = 1 THEN 1 ELSE 0 END AS spoofed,
       split, scope,
       starts_with(raw.prn, 'ch') IS TRUE AS is_startup,
       NOT is_startup AND (n.cn0 >= 0) IS TRUE AS is_clean
FROM raw JOIN numbers n USING (row_id)
