"""Test the saved detector against brute-force tree traversal and per-window scoring."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from signalwatch.models.detector import Detector, StoredDetector
from signalwatch.models.forest import IsolationForest
from signalwatch.queries import scoring
from signalwatch.sources.runs import latest_run
from tests import made_up
from tests.brute_force import ReferenceDetector, read_upload, traverse_tree
from tests.support import assert_same_rows, override_block_rows, run_reference_sql

KEY = ["receiver_id", "time"]


@pytest.fixture(scope="module")
def slow(odd_tables) -> ReferenceDetector:
    return ReferenceDetector(odd_tables)


@pytest.fixture(scope="module")
def vectors(odd_tables) -> pa.Table:
    return run_reference_sql(odd_tables, "aligned_feature_vectors")


@pytest.fixture(scope="module")
def expected(slow, vectors) -> pd.DataFrame:
    return slow.score(vectors)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (scoring.isolation_scores, ["iso_score"]),
        (scoring.boosted_probabilities, ["probability"]),
        (scoring.epoch_sequence_scores, ["recon_error", "padded"]),
        (scoring.score_field_log, ["spoofed", "confidence"]),
    ],
)
def test_epoch_scores_match_reference(spark, odd_tables, expected, query, columns):
    assert expected[columns[0]].nunique() > 1
    assert_same_rows(query(spark, odd_tables), expected[KEY + columns])


def test_full_size_detector_matches_reference(spark, sample_tables):
    vectors = run_reference_sql(sample_tables, "aligned_feature_vectors")
    expected = ReferenceDetector(sample_tables).score(vectors)
    actual = scoring.score_field_log(spark, sample_tables)
    assert_same_rows(actual, expected[actual.columns])


def test_windows_span_block_boundaries(spark, odd_tables, expected):
    windows = expected[~expected.padded].rename(columns={"time": "end_time"})
    with override_block_rows(spark, 25):
        actual = scoring.recurrent_window_errors(spark, odd_tables)
    assert_same_rows(actual, windows[actual.columns])


@pytest.mark.parametrize("nodes", [1, 50])
def test_forest_above_broadcast_limit_matches_reference(
    spark, detector, vectors, expected, nodes
):
    forest = IsolationForest(
        detector.forest.table, detector.forest.width, broadcast_nodes=nodes
    )
    actual = forest.score(spark.createDataFrame(vectors)).drop("features")
    assert_same_rows(actual, expected[actual.columns])


def test_ranks_top_features_of_anomalous_windows(spark, odd_tables, slow, expected):
    windows = expected[~expected.padded]
    alarms = windows[windows.recon_error > slow.config["lstm_thresh"]]
    assert 0 < len(alarms) < len(windows)
    top_features = [
        {
            "receiver_id": window.receiver_id,
            "end_time": window.time,
            "place": rank,
            "feature": slow.config["feat_cols"][feature_index],
            "feature_error": window.feature_errors[feature_index],
            "error_share": window.feature_errors[feature_index]
            / window.feature_errors.sum(),
        }
        for window in alarms.itertuples()
        for rank, feature_index in enumerate(np.argsort(-window.feature_errors)[:3], 1)
    ]
    assert_same_rows(scoring.anomaly_top_features(spark, odd_tables), top_features)


def test_feature_reliance_matches_per_feature_ablation(
    spark, odd_tables, slow, expected
):
    reliance = []
    for feature_index, name in enumerate(slow.config["feat_cols"]):
        changes = []
        for epoch in expected.itertuples():
            inputs = [*epoch.features, epoch.iso_score]
            inputs[feature_index] = slow.config["scaler_mean"][feature_index]
            changes.append(abs(slow.probability(inputs) - epoch.probability))
        summary = {"mean_change": np.mean(changes), "max_change": max(changes)}
        reliance.append({"feature": name, **summary})
    assert_same_rows(scoring.classifier_feature_reliance(spark, odd_tables), reliance)


def test_contributions_match_exact_shapley_values(spark, odd_tables, slow, expected):
    actual = (
        scoring.explain_classifier_scores(spark, odd_tables)
        .toPandas()
        .merge(expected, on=KEY)
    )
    assert len(actual) == len(expected)
    margin_deltas = actual.margin - actual.base_margin
    assert list(actual.contributions.map(sum)) == pytest.approx(list(margin_deltas))
    baseline = [*slow.config["scaler_mean"], -0.5]
    for epoch in actual[::12].itertuples():
        inputs, margins = [*epoch.features, epoch.iso_score], {}
        for subset in product((0, 1), repeat=8):
            masked = np.where(subset, inputs, baseline)
            margins[subset] = sum(
                t["leaf_value"][traverse_tree(t, masked, False)[0]]
                for t in slow.booster
            )
        shapley = [
            sum(
                (margins[(*s[:n], 1, *s[n + 1 :])] - margin)
                / (8 * math.comb(7, sum(s)))
                for s, margin in margins.items()
                if not s[n]
            )
            for n in range(8)
        ]
        assert list(epoch.contributions) == pytest.approx(shapley, abs=1e-12)
        assert epoch.base_margin == pytest.approx(margins[(0,) * 8])
        assert epoch.margin == pytest.approx(margins[(1,) * 8])


def reference_scores(
    log: pa.Table, slow: ReferenceDetector, tables_dir
) -> pd.DataFrame:
    tables = {
        "field_log": log,
        "saved_config": made_up.make_detector_tables()["config"],
    }
    return slow.score(
        run_reference_sql(
            made_up.write_tables(tables_dir, tables), "aligned_feature_vectors"
        )
    )


def test_uploads_are_scored_as_one_log_per_receiver(spark, odd_tables, slow, tmp_path):
    lines = [
        line
        for upload in made_up.make_uploads().to_pylist()
        for line in read_upload(upload)[1]
    ]
    lines.sort(key=lambda line: (line["file_id"], line["line_no"]))
    log = [line | {"row_id": row_id} for row_id, line in enumerate(lines)]
    expected = reference_scores(
        pa.Table.from_pylist(log, made_up.LOG_ARROW_SCHEMA), slow, tmp_path
    )
    actual = scoring.score_log_files(spark, odd_tables)
    assert_same_rows(actual, expected[actual.columns])


def test_computes_confusion_matrix_per_receiver(
    spark, odd_tables, odd_log, slow, tmp_path
):
    labels = (
        run_reference_sql(odd_tables, "epoch_features")
        .select([*KEY, "spoofed"])
        .to_pandas()
    )
    joined = reference_scores(odd_log.toArrow(), slow, tmp_path).merge(
        labels, on=KEY, suffixes=("_call", "")
    )
    outcome = np.array(["tn", "fp", "fn", "tp"])[
        2 * joined.spoofed + joined.spoofed_call
    ]
    counts = pd.crosstab(joined.receiver_id, outcome).reset_index()
    counts["f1"] = (2 * counts.tp / (2 * counts.tp + counts.fp + counts.fn)).fillna(0)
    actual = scoring.evaluate_saved_detector(spark, odd_tables)
    assert_same_rows(actual, counts[actual.columns])


def test_empty_log_returns_no_predictions(spark, empty_tables):
    assert scoring.score_field_log(spark, empty_tables).count() == 0
    reliance = scoring.classifier_feature_reliance(spark, empty_tables).collect()
    assert [row[1:] for row in reliance] == [(0, 0)] * 7


def test_save_load_round_trip_preserves_values(spark, odd_tables, detector, tmp_path):
    detector.save(str(tmp_path))
    for part, table in made_up.make_detector_tables().items():
        stored = latest_run(spark, str(tmp_path)).read(part).toArrow()
        if part == "config":
            table = table.append_column("rolling_rows", [[5]])
            table = table.append_column("classifier_weight", [[0.7]])
        key = table.column_names[0]
        assert stored.sort_by(key).to_pylist() == table.sort_by(key).to_pylist()
    checksums = scoring.bundle_round_trip(spark, odd_tables)
    assert_same_rows(checksums, Detector.load(spark, str(tmp_path)).checksums())
    assert checksums.count() == 4 + 12 + 25 + 22
    assert checksums.where("item = 'scaler_mean'").first()[2:] == (
        7,
        pytest.approx(51.2),
    )


@pytest.mark.parametrize(
    ("part", "column", "damage", "complaint"),
    [
        ("config", "scaler_mean", lambda values: values[1:], "one mean and one scale"),
        ("config", "scaler_scale", lambda values: [0.0] * len(values), "positive"),
        ("config", "aug_cols", lambda values: values[::-1], "aug_cols"),
        (
            "forest",
            "split_feature",
            lambda values: [7] * len(values),
            "outside the list",
        ),
        ("forest", "leaf_size", lambda values: values[1:], "one entry per node"),
        (
            "booster",
            "right_child",
            lambda values: [99] * len(values),
            "outside the tree",
        ),
        ("booster", "leaf_value", lambda values: [None] * len(values), "non-finite"),
        ("network", "weights", lambda values: values[1:], "finite weights"),
        ("network", "tensor_name", str.upper, "does not fit"),
    ],
)
def test_load_rejects_corrupt_detector(spark, part, column, damage, complaint):
    tables = made_up.make_detector_tables()
    rows = [row | {column: damage(row[column])} for row in tables[part].to_pylist()]
    tables[part] = pa.Table.from_pylist(rows, tables[part].schema)
    with pytest.raises(ValueError, match=complaint):
        StoredDetector(lambda name: spark.createDataFrame(tables[name])).load()
