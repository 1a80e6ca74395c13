SELECT receiver_id, min(time) AS start_time, max(time) AS end_time, count(*) AS n_epochs,
       row_number() OVER (PARTITION BY receiver_id ORDER BY genuine_before) AS attack_no
FROM (SELECT *, sum(1 - spoofed) OVER (PARTITION BY receiver_id ORDER BY time) AS genuine_before
      FROM {raw_epochs})
WHERE spoofed = 1
GROUP BY receiver_id, genuine_before
