"""Test features against hand-computed values, and check data leakage and query plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from signalwatch.columns import EPOCH_FEATURES, MEASUREMENTS
from signalwatch.operators import splits
from signalwatch.operators.cleaning import clean
from signalwatch.operators.cross_sections import (
    with_section_features,
    section_statistics,
)
from signalwatch.operators.features import epoch_features, with_row_features
from signalwatch.operators.tracks import with_track_features
from signalwatch.sources.tables import create_small_table
from tests.support import assert_same_rows, override_block_rows, session_settings


def make_measurements(spark, **overrides: list):
    """Create cleaned rows for one receiver. Unspecified measurements default to 1."""
    n_rows = len(next(iter(overrides.values())))
    columns = [overrides.get(name, [1] * n_rows) for name in MEASUREMENTS]
    schema = ", ".join(
        f"{name} {'int' if name == 'prn' else 'double'}" for name in MEASUREMENTS
    )
    df = create_small_table(
        spark, zip(range(n_rows), *columns), f"row_id bigint, {schema}"
    )
    return df.selectExpr("*", "0L AS receiver_id", "row_id AS time")


def collect_columns(df) -> dict[str, list]:
    return df.orderBy("row_id").toArrow().to_pydict()


def test_track_features_handle_clock_stall_gap_and_null_pseudorange(spark):
    track = make_measurements(
        spark,
        rx_time=[10, 11, 12, 12, 13, 20, 21, 22],
        pseudorange_m=[1000, 1002, 1006, 1006, 1012, 1082, None, 1090],
        carrier_phase=[0, 10, 20, 25, 35, 105, 115, 127],
        carrier_doppler_hz=[10] * 8,
    )
    actual = collect_columns(with_track_features(track))
    assert actual["pseudo_rate"] == [0, 2, 4, 0, 6, 10, None, None]
    assert actual["pseudo_rate_accel"] == [0, 2, 2, 4, 6, 4, 0, 0]
    assert actual["typical_interval"] == [None, None, 1, 1, 1, 1, 1, 1]
    assert actual["is_gap"] == [0, 0, 0, 0, 0, 1, 0, 0]
    assert actual["real_pseudo_jump"] == [None, 2, 4, 0, 6, 0, None, None]
    assert actual["doppler_phase_consistency"] == [0, 0, 0, 0, 0, 0, 0, 2]
    assert actual["residual_pd"][:2] == pytest.approx([1.902937, 3.902937])
    assert actual["pseudorange_m_roll_std"] == pytest.approx(
        [0, 0, 1.414214, 3.055050, 3, 4.604346, 33.952909, 37.107951]
    )


def test_correlator_features_for_active_and_idle_channels(spark):
    df = make_measurements(
        spark, ec=[6, 0], lc=[4, 0], pc=[10, 0], pip=[3, 0], pqp=[4, -1e-6]
    )
    actual = collect_columns(with_row_features(df))
    assert actual["correlator_symmetry"] == pytest.approx([0.2, 0])
    assert actual["prompt_balance"] == pytest.approx([1, 0])
    assert actual["el_power_ratio"] == pytest.approx([0.52, 0])
    assert actual["pip_pqp_ratio"] == [pytest.approx(0.75), None]


def test_cross_section_counts_rows_and_excludes_null_rx_time(spark):
    df = make_measurements(
        spark, prn=[1, 1, None, 3], cn0=[40, 42, 44, 9], rx_time=[5, 5, 5, None]
    )
    actual = collect_columns(with_section_features(df))
    assert actual["prn_count"] == [2, 2, 2, None]
    assert actual["cn0_std_time"] == [2, 2, 2, None]
    assert actual["cn0_dev"] == [-2, 0, 2, None]


def test_mean_pseudorange_retains_precision_in_large_cross_section(spark):
    single_row_df = make_measurements(spark, pseudorange_m=[21938398.759])
    replicated_df = single_row_df.withColumn(
        "row_id", F.explode(F.sequence(F.lit(1), F.lit(500_000)))
    )
    mean = section_statistics(replicated_df).first().pseudorange_m_mean_time
    assert mean == pytest.approx(21938398.759, rel=0, abs=1e-8)


def test_track_features_have_no_lookahead(odd_log):
    df = clean(odd_log)
    before_cutoff = "rx_time < 700"
    assert_same_rows(
        with_track_features(df).filter(before_cutoff),
        with_track_features(df.filter(before_cutoff)),
    )


def test_validation_rows_do_not_leak_into_training_features(odd_log):
    split = splits.split_epochs(odd_log)
    modified_range = F.expr("if(split = 'validation', '123', pseudorange_m)")
    modified_log = (
        splits.with_split(odd_log, split)
        .withColumn("pseudorange_m", modified_range)
        .drop("split")
    )
    before, after = (
        splits.split_epoch_vectors(log, split) for log in (odd_log, modified_log)
    )
    assert_same_rows(after.filter("split = 'train'"), before.filter("split = 'train'"))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_epoch_features_use_one_shuffle_and_no_python_udfs(odd_log):
    epochs = epoch_features(clean(odd_log.drop("spoofed")))
    assert epochs.columns == ["receiver_id", "time", *EPOCH_FEATURES]
    assert len(EPOCH_FEATURES) == 119
    assert get_executed_plan(epochs).count("Exchange") == 1
    assert "Python" not in get_executed_plan(epochs)


def test_skewed_receivers_are_split_without_single_partition_stage(spark, odd_log):
    with override_block_rows(spark, 900):
        plan = get_executed_plan(epoch_features(clean(odd_log)))
    assert "hashpartitioning(receiver_id" in plan and "block_no" in plan
    assert not any(
        node in plan for node in ("SinglePartition", "NestedLoop", "Cartesian")
    )


def test_non_skewed_receivers_are_scanned_once(spark, odd_log):
    verbose_plan_conf = {"spark.sql.maxMetadataStringLength": "999"}
    with override_block_rows(spark, 900), session_settings(spark, verbose_plan_conf):
        plan = get_executed_plan(epoch_features(clean(odd_log)))
    pushed_filters = re.findall(r"PushedFilters: (.*), ReadSchema", plan)
    assert sorted(
        "EqualTo(receiver_id,1)" in filters for filters in pushed_filters
    ) == [False, True, True]
