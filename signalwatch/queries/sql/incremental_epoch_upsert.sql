SELECT * FROM {epoch_features}
