SELECT receiver_id, time, split, * EXCLUDE (receiver_id, time, split) FROM {epochs:split_log}
