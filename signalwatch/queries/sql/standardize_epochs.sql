WITH cells AS {feature_values:split_log}, scaler AS (
    SELECT feature, avg(value) AS mean, stddev_pop(value) AS deviation
    FROM cells WHERE split = 'train' AND spoofed = 0 GROUP BY feature
), scaled AS (
    SELECT receiver_id, time,
           map_from_entries(list((feature, (value - coalesce(mean, 0))
                                           / CASE WHEN deviation >= 1e-9 THEN deviation ELSE 1 END))) AS z
    FROM cells LEFT JOIN scaler USING (feature)
    GROUP BY receiver_id, time
), names AS (
    SELECT receiver_id, time, split, spoofed, alias(COLUMNS(* EXCLUDE (receiver_id, time, split, spoofed)))
    FROM {epochs:split_log}
)
SELECT receiver_id, time, split, spoofed,
       list_transform(['_mean', '_std', '_min', '_max'], lambda suffix:
           z[COLUMNS(lambda c: NOT regexp_matches(c, 'time$|^(receiver_id|split|spoofed|prn_count|z)$')) || suffix]),
       z[COLUMNS('_(mean|std)_time$|^prn_count$')]
FROM names JOIN scaled USING (receiver_id, time)
