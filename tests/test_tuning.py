"""Test thresholds and blending: hand-computed cases and results not expressible in SQL."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from signalwatch.operators import blending
from signalwatch.queries import tuning
from signalwatch.sources.tables import create_small_table
from tests.support import assert_rank_within, run_reference_sql


def make_scores(spark, rows):
    return create_small_table(spark, rows, "confidence double, spoofed int").selectExpr(
        "*", "0 AS lot"
    )


def test_constant_reconstruction_error_contributes_zero_to_blend(spark):
    scores = create_small_table(
        spark, [(0.5, 3.0)] * 4, "probability double, recon_error double"
    )
    assert {
        row.confidence for row in blending.blend_branch_scores(scores).collect()
    } == {0.35}


def assert_minimizes_loss(weights: np.ndarray, epochs: pd.DataFrame) -> None:
    inputs = np.column_stack(
        [np.ones(len(epochs)), epochs.probability, epochs.scaled_error]
    )
    gradient = (
        inputs.T @ (1 / (1 + np.exp(-inputs @ weights)) - epochs.spoofed) + weights
    )
    assert np.abs(gradient).max() < 1e-6


def test_fitted_blend_weights_minimize_regularized_loss(spark, odd_tables):
    fitted = dict(tuning.fitted_blend_weights(spark, odd_tables).collect())
    weights = np.array(
        [fitted[term] for term in ("intercept", "probability", "scaled_error")]
    )
    assert_minimizes_loss(
        weights, run_reference_sql(odd_tables, "labelled_epochs").to_pandas()
    )


@pytest.mark.parametrize("rows", [[], [(0.9, 0.2, 1)] * 500])
def test_blend_fit_converges_on_empty_or_single_class_input(spark, rows):
    epochs = create_small_table(
        spark, rows, "probability double, scaled_error double, spoofed int"
    )
    weights = np.array(list(blending.fit_logistic_blend(epochs).values()))
    assert_minimizes_loss(weights, epochs.toPandas())


def test_approx_bounds_are_within_rank_tolerance(spark, odd_tables):
    blended = tuning.approx_blend_scores(spark, odd_tables).toPandas()
    exact = run_reference_sql(odd_tables, "blended_epochs").to_pandas()
    ((lo, hi),) = set(zip(blended.lo, blended.hi))
    assert_rank_within(lo, exact.recon_error, 0.01, 0.001)
    assert_rank_within(hi, exact.recon_error, 0.99, 0.001)
    joined = blended.merge(
        exact, on=["receiver_id", "time"], how="outer", suffixes=("", "_exact")
    )
    scaled = (joined.recon_error.clip(lo, hi) - lo) / (hi - lo + 1e-9)
    assert list(joined.confidence) == pytest.approx(
        list(0.7 * joined.probability + 0.3 * scaled)
    )


def test_approx_receiver_percentiles_are_within_rank_tolerance(spark, odd_tables):
    archive = pd.read_parquet(f"{odd_tables}/score_archive.parquet").drop_duplicates()
    finite = archive[np.isfinite(archive.recon_error)]
    errors_by_receiver = dict(list(finite.groupby("receiver_id").recon_error))
    estimates = tuning.approx_error_percentiles(spark, odd_tables).collect()
    assert len(estimates) == 4 * len(errors_by_receiver)
    for receiver, pct, n_epochs, estimate in estimates:
        assert n_epochs == len(errors_by_receiver[receiver])
        assert_rank_within(estimate, errors_by_receiver[receiver], pct / 100, 0.001)
