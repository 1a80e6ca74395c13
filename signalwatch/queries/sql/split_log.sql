SELECT train_log.*, split
FROM train_log JOIN {stratified_temporal_split:train_log} USING (receiver_id, time)
