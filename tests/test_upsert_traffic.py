"""Test that batch upserts shuffle keys rather than whole rows."""

from __future__ import annotations

from signalwatch.operators.cleaning import clean
from signalwatch.operators.features import (
    expand_feature_columns,
    pack_feature_statistics,
    grouped_epoch_vectors,
)
from signalwatch.plans.incremental import (
    _get_latest_epochs,
    _find_changed_epochs,
    split_late_rows,
)
from signalwatch.sources.tables import create_small_table
from tests.support import (
    assert_same_rows,
    override_block_rows,
    session_settings,
    shuffled_columns,
    run_reference_sql,
)


def test_superseded_epochs_are_dropped_without_shuffling_features(spark):
    old = [(1, -65, 0.0, 0), (1, 63, 0.0, 0), (1, 63, 0.0, 1), (1, None, 0.0, 0)]
    new = [
        (1, -65, 1.0, 1),
        (1, 63, 1.0, 2),
        (1, None, 1.0, 1),
        (1, -1, 1.0, 0),
        (2, 63, 1.0, 0),
    ]
    schema = "receiver_id long, time long, features double, batch_no long"
    latest_df = _get_latest_epochs(create_small_table(spark, old + new, schema))
    assert latest_df.count() == len(new) and set(latest_df.collect()) == set(new)
    non_null_df = _get_latest_epochs(
        create_small_table(spark, old[:2] + new[:2], schema).dropna()
    )
    assert sum("features" in columns for columns in shuffled_columns(non_null_df)) == 0


def test_smallest_feature_change_is_detected_as_update(spark):
    schema = "receiver_id long, time long, features array<double>"
    stored = create_small_table(spark, [(1, 1, [1.0]), (1, 2, [1.0])], schema)
    incoming = create_small_table(
        spark, [(1, 1, [1.0]), (1, 2, [1 + 2**-52]), (1, 3, [1.0])], schema
    )
    changes = _find_changed_epochs(incoming, stored).select("time", "is_inserted")
    assert sorted(changes.collect()) == [(2, False), (3, True)]


def test_late_rows_above_broadcast_limit_do_not_shuffle_log(spark, monkeypatch):
    monkeypatch.setattr("signalwatch.runtime.MAX_BROADCAST_KEYS", 10)
    log = spark.range(300).selectExpr(
        "id AS row_id", "1L AS receiver_id", "id % 200 AS time", "string(id) AS cn0"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for df, expected_ids in zip(
            split_late_rows(log), (range(200), range(200, 300))
        ):
            assert not any("cn0" in columns for columns in shuffled_columns(df))
            assert sorted(row.row_id for row in df.collect()) == list(expected_ids)


def test_features_match_reference_for_small_and_large_receiver_groups(
    spark, odd_tables, odd_log
):
    cleaned = clean(odd_log)
    max_group_size = max(
        size for _, size in cleaned.groupBy("receiver_id").count().collect()
    )
    with override_block_rows(spark, max_group_size // 2):
        actual = pack_feature_statistics(
            expand_feature_columns(grouped_epoch_vectors(cleaned))
        )
        assert_same_rows(actual, run_reference_sql(odd_tables, "epoch_features"))
