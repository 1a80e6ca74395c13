SELECT receiver_id, prn, arc_no, count(*) AS n_rows, min(time) AS first_time, max(time) AS last_time,
       avg(cn0) AS cn0_mean, max(real_pseudo_jump) AS max_range_jump
FROM (SELECT *, (1 + sum(is_gap) OVER (PARTITION BY receiver_id, prn
                                       ORDER BY rx_time NULLS LAST, row_id))::BIGINT AS arc_no
      FROM {derived_rows} WHERE prn > 0)
GROUP BY receiver_id, prn, arc_no
