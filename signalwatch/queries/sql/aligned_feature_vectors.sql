SELECT * FROM {feature_vectors:field_log}
