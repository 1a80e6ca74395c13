"""Test small synthetic inputs against hand-computed results."""

from __future__ import annotations

import math

import pytest

from signalwatch.columns import MEASUREMENTS, STATISTICS
from signalwatch.operators import evaluation, profiling, series, splits
from signalwatch.operators.cleaning import clean
from signalwatch.operators.features import epoch_features, with_row_features
from signalwatch.sources.tables import create_small_table


def make_raw_log(spark, **overrides):
    """Build one receiver's raw log. By default, each row is its own epoch and measurements are 1."""
    num_rows = len(next(iter(overrides.values())))
    columns = ("channel", *MEASUREMENTS, "spoofed")
    values = [map(str, overrides.get(name, [1] * num_rows)) for name in columns]
    rows = zip(range(num_rows), overrides.get("time", range(num_rows)), *values)
    schema = ", ".join(
        ["row_id bigint", "time bigint", *(f"{name} string" for name in columns)]
    )
    return create_small_table(spark, rows, schema).selectExpr("*", "0L AS receiver_id")


def test_epoch_features_zero_fill_nulls_and_use_lowest_prn_cross_section(spark):
    log = make_raw_log(
        spark,
        time=[7, 7, 7],
        prn=[9, 2, 5],
        rx_time=[11, 10, 10],
        cn0=[30, 40, 44],
        pip=[3, 6, "N/A"],
        pqp=[4, 8, 1],
        spoofed=[0, 1, 0],
    )
    (epoch,) = epoch_features(clean(log)).collect()
    assert [epoch[f"pc_magnitude_{name}"] for name in STATISTICS] == [5, 5, 0, 10]
    assert (epoch.cn0_mean_time, epoch.prn_count, epoch.spoofed) == (42, 2, 1)
    assert (epoch.cn0_dev_min, epoch.cn0_dev_max, epoch.cn0_std_time) == (
        -2,
        2,
        math.sqrt(8),
    )


def test_rolling_window_size_controls_feature_lookback(spark):
    df = clean(make_raw_log(spark, rx_time=range(1, 6), cn0=[10, 40, 42, 44, 0]))
    for window_size, expected_std in {
        2: math.sqrt(2),
        3: 2,
        5: math.sqrt(776 / 3),
    }.items():
        last_epoch = (
            epoch_features(df, rolling_rows=window_size).filter("time = 4").first()
        )
        assert last_epoch.cn0_roll_std_mean == pytest.approx(expected_std)


def test_timing_phase_and_range_consistency_features(spark):
    # A range of 0.1 light-seconds spans 157,542,000 carrier cycles; this phase is 10 cycles higher.
    log = make_raw_log(
        spark,
        pseudorange_m=[29979245.8],
        carrier_phase=[157542010],
        tow=[100.25],
        rx_time=[100],
        carrier_doppler_hz=[-1000],
    )
    row = with_row_features(clean(log)).first()
    actual = row.timing_residual, row.carrier_pseudo_consistency, row.doppler_velocity
    assert actual == pytest.approx((0.15, 1.9029367, -190.29367))


def test_validation_split_is_last_fifth_of_each_class(spark):
    times = [-130, -65, -64, -1, -1, 0, 63, 64, 127, 128]
    log = make_raw_log(spark, time=times, spoofed=[0, 1, 1, 0, 1, 0, 0, 0, 0, 0])
    rows = splits.with_split(log, splits.split_epochs(log)).orderBy("row_id").collect()
    assert [row.time for row in rows if row.split == "validation"] == [-1, -1, 127, 128]


def test_detects_single_step_change_in_any_signal(spark):
    step = [40] * 8 + [56] * 9
    ramp = [n / 8 for n in range(17)]
    df = series.series_rows(make_raw_log(spark, cn0=step, tcd=step[::-1], pip=ramp))
    # Fifteen jumps of 0 and one of 16 have mean 1 and standard deviation 4.
    assert series.sigma_jumps(df).collect() == [(8, 0, 8, 1, 56, 16, pytest.approx(13))]
    assert [(row.time, row.tcd) for row in series.sigma_jumps(df, "tcd").collect()] == [
        (9, 40)
    ]
    assert sorted(row.signal for row in series.signal_jumps(df).collect()) == [
        "cn0",
        "tcd",
    ]


def test_intervals_exclude_remainder_rows(spark):
    log = make_raw_log(spark, ec=range(19), pc=[0] + [2] * 18)
    actual = sorted(row[2:] for row in profiling.early_late_intervals(log).collect())
    assert len(actual) == 16
    assert actual[:3] + actual[-1:] == [(1, 0, None), (1, 1, 0), (2, 0, 0.5), (8, 1, 7)]


def test_classification_report_for_known_confusion_matrix(spark):
    rows = [(1, 0.5)] * 3 + [(0, 0.9)] + [(1, 0.4)] * 2 + [(0, 0.1)] * 14
    scores = create_small_table(spark, rows, "spoofed int, confidence double")
    actual = {
        row.entry: row[1:]
        for row in evaluation.classification_report(scores, 0.5).collect()
    }
    assert actual["Spoofed"] == pytest.approx((3 / 4, 3 / 5, 2 / 3, 5))
    assert actual["Genuine"] == pytest.approx((7 / 8, 14 / 15, 28 / 31, 15))
    assert actual["accuracy"] == (None, None, 0.85, 20)
    assert actual["macro avg"] == pytest.approx((13 / 16, 23 / 30, 73 / 93, 20))
    assert actual["weighted avg"] == pytest.approx((27 / 32, 0.85, 1 / 6 + 21 / 31, 20))


def test_classifier_metrics_per_fold(spark):
    rows = [(1, 1, 0.5), (1, 1, 0.25), (1, 0, 0.875), (2, 0, 0.25)]
    scores = create_small_table(
        spark, rows, "fold int, spoofed int, probability double"
    )
    first_fold, second_fold = sorted(evaluation.classifier_metrics(scores).collect())
    assert tuple(first_fold) == pytest.approx((1, 3, 2, 0.5, 2 * math.log(2)))
    assert tuple(second_fold) == pytest.approx((2, 1, 0, 0, math.log(4 / 3)))
