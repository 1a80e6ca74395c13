SELECT log_name, receiver_id, min(time) AS first_time, max(time) AS last_time, count(*) AS n_rows,
       count(DISTINCT time) AS n_epochs, last_time - first_time + 1 - n_epochs AS missing_epochs
FROM (SELECT 'train_log' AS log_name, receiver_id, time FROM train_log
      UNION ALL
      SELECT 'field_log', receiver_id, time FROM field_log)
GROUP BY log_name, receiver_id
