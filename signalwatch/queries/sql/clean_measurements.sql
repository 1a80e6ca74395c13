SELECT * EXCLUDE (split, scope, is_startup, is_clean) FROM {typed_rows} WHERE is_clean
