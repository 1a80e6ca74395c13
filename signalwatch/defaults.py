"""Detection constants that must be consistent across pipeline stages."""

SEED = 42

# The earliest epochs per receiver and class form the training set, which is split into folds.
TRAIN_FRACTION = 0.8
FOLDS = 5

# Trailing window size, in track rows, for rolling deviations and the typical sampling interval.
ROLLING_ROWS = 5

# The sequence model's window length, and the fraction of latest epochs held out from its training.
WINDOW_EPOCHS = 20
HOLDOUT_FRACTION = 0.15

# The classifier's ensemble weight, and the decision threshold used when none has been tuned.
CLASSIFIER_WEIGHT = 0.7
DEFAULT_THRESHOLD = 0.5
