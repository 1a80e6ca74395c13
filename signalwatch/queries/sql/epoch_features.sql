SELECT * EXCLUDE (split) FROM {epochs}
