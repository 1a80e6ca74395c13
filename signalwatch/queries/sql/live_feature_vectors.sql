SELECT * FROM {feature_vectors:live_log}
