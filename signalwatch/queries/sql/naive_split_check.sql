SELECT receiver_id, count(*) AS n_epochs, count(*) FILTER (spoofed = 1) AS spoofed_epochs,
       count(*) FILTER (spoofed = 1 AND is_late) AS naive_spoofed,
       count(*) FILTER (spoofed = 1 AND split = 'validation') AS stratified_spoofed,
       spoofed_epochs > 0 AND naive_spoofed = 0 AS naive_fails
FROM (SELECT *, row_number() OVER (PARTITION BY receiver_id ORDER BY time)
                > count(*) OVER (PARTITION BY receiver_id) * 4 // 5 AS is_late
      FROM {split_epochs})
GROUP BY receiver_id
