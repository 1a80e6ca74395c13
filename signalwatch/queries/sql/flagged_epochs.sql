SELECT *, confidence >= (SELECT threshold FROM {best_threshold}) AS flagged FROM {blended_epochs}
