WITH cells AS (
    SELECT receiver_id, time,
           (unnest(features)::DOUBLE - unnest((SELECT scaler_mean FROM saved_config)))
           / unnest((SELECT scaler_scale FROM saved_config)) AS z
    FROM {aligned_feature_vectors}
)
SELECT receiver_id, time AS end_time, lag(time, 19) OVER log AS start_time,
       row_number() OVER log - 20 AS window_no, avg(power) OVER (log ROWS 19 PRECEDING) AS mean_square
FROM (SELECT receiver_id, time, avg(z * z) AS power FROM cells GROUP BY receiver_id, time)
WINDOW log AS (PARTITION BY receiver_id ORDER BY time)
QUALIFY window_no >= 0
