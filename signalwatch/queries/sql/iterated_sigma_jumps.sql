WITH RECURSIVE rounds AS (
    SELECT row_id, receiver_id, time, prn, 0 AS round_no, jump, 'inf'::DOUBLE AS jump_limit
    FROM {series_rows} WHERE jump IS NOT NULL
    UNION ALL
    SELECT *
    FROM (SELECT row_id, receiver_id, time, prn, round_no + 1, jump,
                 avg(jump) OVER series + 3 * stddev_samp(jump) OVER series AS next_limit
          FROM rounds
          WHERE jump - jump_limit <= 1e-9
          WINDOW series AS (PARTITION BY receiver_id, prn))
    QUALIFY max(jump - next_limit) OVER (PARTITION BY receiver_id, prn) > 1e-9
)
SELECT * FROM rounds WHERE jump - jump_limit > 1e-9
