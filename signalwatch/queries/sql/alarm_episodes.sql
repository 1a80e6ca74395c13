SELECT receiver_id, min(time) AS start_time, max(time) AS end_time, count(*) AS n_alarms,
       max(confidence) AS peak_confidence, avg(confidence) AS mean_confidence,
       count(*) FILTER (spoofed = 1) AS true_alarms
FROM (SELECT *, count(*) FILTER (gap > 20) OVER (PARTITION BY receiver_id ORDER BY time) AS episode
      FROM (SELECT *, time - lag(time) OVER (PARTITION BY receiver_id ORDER BY time) AS gap
            FROM {flagged_epochs} WHERE flagged))
GROUP BY receiver_id, episode
