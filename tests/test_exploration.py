"""Test the invariants and error bounds of sampling, jump detection and sketches."""

from __future__ import annotations

import pandas as pd
import pytest

from signalwatch.columns import MEASUREMENTS
from signalwatch.operators import profiling, series
from signalwatch.queries import exploration
from tests.support import assert_rank_within, assert_same_rows, run_reference_sql


def test_sample_depends_on_seed_not_partitioning(spark, odd_tables, odd_log):
    sample = exploration.sample_rows(spark, odd_tables).collect()
    assert len(set(sample)) == 5 and set(sample) <= set(odd_log.collect())
    assert profiling.sample_rows(odd_log.repartition(7)).collect() == sample
    assert profiling.sample_rows(odd_log, seed=1).collect() != sample


def test_distributed_sigma_jumps_match_reference_sql(odd_tables, odd_log):
    expected = run_reference_sql(odd_tables, "iterated_sigma_jumps")
    assert max(expected["round_no"].to_pylist()) > 2
    assert_same_rows(series.iterated_sigma_jumps(odd_log, jumps_per_task=30), expected)


def test_approx_feature_quantiles_are_within_rank_error(spark, odd_tables):
    feature_values = run_reference_sql(odd_tables, "feature_values").to_pandas()
    groups = dict(list(feature_values.groupby(["feature", "spoofed"]).value))
    estimates = exploration.approx_feature_quantiles(spark, odd_tables).collect()
    assert len(estimates) == 119 * 2 * 5
    for feature, label, pct, n_epochs, estimate in estimates:
        assert n_epochs == len(groups[feature, label])
        assert_rank_within(estimate, groups[feature, label], pct / 100, 0.005)


def test_coverage_deduplicates_epochs_across_logs(spark, odd_tables):
    logs = (
        run_reference_sql(odd_tables, "clean_measurements", log)
        for log in ("train_log", "field_log")
    )
    pdf = pd.concat(log.to_pandas() for log in logs)
    pdf["epoch"] = list(zip(pdf.receiver_id, pdf.time))
    expected = pdf.groupby("prn", as_index=False).agg(
        n_rows=("time", "size"),
        approx_receivers=("receiver_id", "nunique"),
        approx_epochs=("epoch", "nunique"),
    )
    assert_same_rows(exploration.approx_satellite_coverage(spark, odd_tables), expected)


def test_approx_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    column_exprs = (f"'1' AS {name}" for name in ("channel", *MEASUREMENTS))
    log = spark.range(200_000).selectExpr(
        "id % 50000 AS receiver_id", "id AS time", *column_exprs
    )
    single, duplicated = (
        profiling.satellite_coverage(*logs).first() for logs in ([log], [log, log])
    )
    assert single[2:] == duplicated[2:] == pytest.approx((50_000, 200_000), rel=0.05)
