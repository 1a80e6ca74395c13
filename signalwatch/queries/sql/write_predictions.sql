SELECT receiver_id, time, flagged::INT AS spoofed, confidence FROM {flagged_epochs}
