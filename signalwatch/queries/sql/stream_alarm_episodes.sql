SELECT receiver_id, min(time) AS start_time, max(time) AS end_time, count(*) AS n_alarms,
       max(probability) AS peak_probability
FROM (SELECT *, count(*) FILTER (gap > 20) OVER (PARTITION BY receiver_id ORDER BY time) AS episode
      FROM (SELECT *, time - lag(time) OVER (PARTITION BY receiver_id ORDER BY time) AS gap
            FROM (SELECT DISTINCT * FROM score_archive WHERE isfinite(probability) AND probability >= 0.5)))
GROUP BY receiver_id, episode
