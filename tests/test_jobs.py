"""Tests for the output written by the preparation and exploration jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from signalwatch.plans import prepare
from signalwatch.sources.tables import read_table
from tests.support import assert_same_rows, run_reference_sql


def test_raw_rows_are_written_unchanged_to_their_split_partition(
    spark, odd_log, tmp_path
):
    run = prepare.split_log(odd_log, str(tmp_path))
    for split in ("train", "validation"):
        epochs = run.read("epochs").where(f"split = '{split}'")
        expected = odd_log.join(epochs, ["receiver_id", "time"], "left_semi")
        actual = spark.read.parquet(f"{run.path}/rows/split={split}")
        assert_same_rows(actual, expected.select(*odd_log.columns))


def test_stored_windows_contain_scaled_epochs_in_time_order(
    spark, odd_tables, detector, tmp_path
):
    scaler = detector.sequence_model.scaler
    run = prepare.build_windows(
        read_table(spark, odd_tables, "field_log"), scaler, str(tmp_path)
    )
    vectors = run_reference_sql(odd_tables, "aligned_feature_vectors").to_pandas()
    features = vectors.set_index(["receiver_id", "time"]).sort_index().features
    windows = pd.read_parquet(f"{run.path}/windows")
    assert len(windows) > 0
    for window in windows.itertuples():
        steps = np.stack(
            features.loc[window.receiver_id].loc[window.start_time : window.end_time]
        )
        expected = (steps - scaler.means) / scaler.scales
        assert np.stack(window.steps) == pytest.approx(expected, abs=1e-6)
