SELECT receiver_id, time, scaled_error, confidence FROM {blended_epochs}
