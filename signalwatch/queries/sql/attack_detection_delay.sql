SELECT receiver_id, min(time) AS start_time, max(time) AS end_time, count(*) AS n_epochs,
       count(*) FILTER (flagged) AS caught_epochs, min(time) FILTER (flagged) - min(time) AS delay
FROM (SELECT *, sum(1 - spoofed) OVER (PARTITION BY receiver_id ORDER BY time) AS genuine_before
      FROM {flagged_epochs} WHERE spoofed IN (0, 1))
WHERE spoofed = 1
GROUP BY receiver_id, genuine_before
