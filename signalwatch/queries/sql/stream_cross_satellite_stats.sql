SELECT * FROM {cross_satellite_stats:field_log}
