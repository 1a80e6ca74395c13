"""Test that block partitioning matches standard window results and keeps block sizes bounded."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from signalwatch.operators.blocks import BLOCK, BlockPartitioner
from tests.support import assert_same_rows, override_block_rows

ORDER_COLUMNS = ["clock", "id"]


def make_skewed_rows(spark, n_rows: int):
    """Generate rows with one hot key. ``clock`` is constant for a third of them and null for some."""
    return spark.range(n_rows).selectExpr(
        "id",
        "if(id % 10 < 8, 0, id % 7) AS key",
        "CASE WHEN id % 3 = 0 THEN 5D WHEN id % 11 != 0 THEN double(hash(id) % 50) END AS clock",
        "if(id % 97 = 0, 9, id % 2) AS lane",
        "hash(id, 1) % 100 AS value",
    )


@pytest.mark.parametrize("block_rows", [1, 3, 70, 10_000])
def test_results_are_independent_of_block_size(spark, block_rows):
    df = make_skewed_rows(spark, 600)
    key_window = Window.partitionBy("key")
    ordering = [F.asc_nulls_last(name) for name in ORDER_COLUMNS]
    expected = df.withColumns(
        {
            "recent": F.sum("value").over(
                Window.partitionBy("key", "lane").orderBy(*ordering).rowsBetween(-4, -1)
            ),
            "total": F.sum("value").over(key_window.orderBy(*ordering)),
            "record": F.max("id").over(key_window.orderBy(*ordering)),
            "size": F.count("*").over(key_window),
            "peers": F.sum("value").over(Window.partitionBy("key", "clock")),
        }
    )

    with override_block_rows(spark, block_rows):
        partitioner = BlockPartitioner(df, ["key"], ORDER_COLUMNS)
    rolling_sum = F.sum("value").over(partitioner.window("lane").rowsBetween(-4, -1))
    results = {
        "recent": partitioner.look_back(
            4, lambda r: r.withColumn("recent", rolling_sum), within=["lane"]
        ),
        "total": partitioner.with_running_sums(
            partitioner.rows, {"total": F.col("value")}
        ),
        "record": partitioner.with_running_maxima(
            partitioner.rows, {"record": F.col("id")}
        ),
        "size": partitioner.with_group_aggregates(
            partitioner.rows, {"size": F.count("*")}
        ),
        "peers": partitioner.with_peer_aggregates(
            partitioner.rows, {"peers": F.sum("value")}
        ),
    }
    for name, actual in results.items():
        predicate = "clock IS NOT NULL" if name == "peers" else "true"
        assert_same_rows(
            *(table.where(predicate).select("id", name) for table in (actual, expected))
        )


def test_hot_key_with_tied_timestamps_is_split_evenly(spark):
    with override_block_rows(spark, 200):
        partitioner = BlockPartitioner(
            make_skewed_rows(spark, 400_000), ["key"], ORDER_COLUMNS, least_rows=20
        )
    sizes = (
        partitioner.rows.where("key = 0")
        .groupBy(BLOCK)
        .count()
        .orderBy(BLOCK)
        .toPandas()["count"]
    )
    assert len(sizes) > 1000
    assert sizes.max() < 500
    assert sizes[:-1].min() >= 20


def test_small_groups_are_not_split(spark):
    assert (
        BLOCK
        not in BlockPartitioner(
            make_skewed_rows(spark, 600), ["key"], ORDER_COLUMNS
        ).rows.columns
    )
