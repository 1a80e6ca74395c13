SELECT receiver_id, time, clean_label AS spoofed,
       if(clean_label = 0, 1, sum(1 - clean_label) OVER () / greatest(sum(clean_label) OVER (), 1)) AS weight
FROM {split_epochs}
WHERE split = 'train' AND clean_label IS NOT NULL
