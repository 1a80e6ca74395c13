SELECT row_id, receiver_id, (i // size + 1)::INT AS interval_no, i % size AS interval_pos,
       (ec - lc) / nullif(pc, 0) AS elcd
FROM (SELECT *, row_number() OVER (PARTITION BY receiver_id ORDER BY row_id) - 1 AS i,
             count(*) OVER (PARTITION BY receiver_id) // 8 AS size
      FROM {typed_rows} WHERE NOT is_startup)
WHERE i < 8 * size
