SELECT receiver_id, prn, count(*) AS n_rows
FROM (SELECT * FROM train_log QUALIFY row_number() OVER (PARTITION BY receiver_id ORDER BY row_id) > 8)
GROUP BY receiver_id, prn
