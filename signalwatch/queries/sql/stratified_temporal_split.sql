SELECT receiver_id, time, spoofed, split, n_rows FROM {split_epochs}
