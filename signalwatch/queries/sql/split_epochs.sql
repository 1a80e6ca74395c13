SELECT *,
       if(row_number() OVER (PARTITION BY receiver_id, spoofed ORDER BY time)
          <= count(*) OVER (PARTITION BY receiver_id, spoofed) * 4 // 5, 'train', 'validation') AS split
FROM {raw_epochs}
