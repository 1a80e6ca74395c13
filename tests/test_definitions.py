"""Tests for queries that have a reference SQL definition."""

from __future__ import annotations

import pytest

from signalwatch.queries import (
    exploration,
    preparation,
    scoring,
    splitting,
    streams,
    tuning,
)
from signalwatch.queries.sql import has_definition

QUERIES = {
    name: query
    for module in (preparation, exploration, splitting, scoring, tuning, streams)
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__ and has_definition(name)
}
# Together, these queries cover every way results propagate across block boundaries.
ORDERED_QUERIES = (
    "alarm_episodes",
    "attack_detection_delay",
    "branch_ranking_quality",
    "early_late_intervals",
    "sequence_holdout",
    "sigma_jumps",
    "split_epoch_features",
    "tracking_arcs",
)


@pytest.mark.parametrize(
    ("name", "rows"),
    {
        "anomaly_threshold": 1,
        "blend_weight_search": 21,
        "branch_ranking_quality": 3,
        "class_counts": 2,
        "classification_report": 5,
        "column_profile": 37,
        "feature_correlations": 7021,
        "feature_drift": 119,
        "split_audit": 2,
        "split_epoch_features": 0,
        "stream_alarm_episodes": 0,
        "threshold_sweep": 180,
        "write_predictions": 0,
    }.items(),
)
def test_queries_return_expected_row_count_on_empty_input(
    spark, empty_tables, name, rows
):
    assert len(QUERIES[name](spark, empty_tables).collect()) == rows
