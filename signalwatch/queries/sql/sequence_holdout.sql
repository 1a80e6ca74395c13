SELECT receiver_id, end_time, start_time, window_no,
       window_no >= windows - greatest(1, windows * 15 // 100) AS held_out
FROM (SELECT receiver_id, time AS end_time, lag(time, 19) OVER log AS start_time,
             row_number() OVER log - 20 AS window_no,
             count(*) OVER (PARTITION BY receiver_id) - 19 AS windows
      FROM {split_epochs}
      WHERE split = 'train' AND clean_label = 0
      WINDOW log AS (PARTITION BY receiver_id ORDER BY time))
WHERE window_no >= 0
