SELECT * EXCLUDE (split, scope) FROM {sections}
