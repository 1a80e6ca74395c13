SELECT receiver_id, time, channel, * EXCLUDE (receiver_id, time, channel, received_at),
       count(*) OVER (PARTITION BY receiver_id, time, channel) AS versions
FROM field_log
QUALIFY row_id = max(row_id) OVER (PARTITION BY receiver_id, time, channel)
