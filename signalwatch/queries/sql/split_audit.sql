SELECT split, count(row_id) AS raw_rows, count(*) FILTER (spoofed = 1) AS spoofed_rows,
       count(DISTINCT epoch) AS raw_epochs,
       count(DISTINCT epoch) FILTER (spoofed = 1) AS spoofed_raw_epochs,
       count(DISTINCT epoch) FILTER (is_clean) AS clean_epochs,
       count(DISTINCT epoch) FILTER (is_clean AND spoofed = 1) AS spoofed_clean_epochs,
       spoofed_clean_epochs > 0 AS has_spoofed
FROM (VALUES ('train'), ('validation')) splits(split)
LEFT JOIN (SELECT *, [receiver_id, time] AS epoch FROM {typed_rows:split_log}) USING (split)
GROUP BY split
