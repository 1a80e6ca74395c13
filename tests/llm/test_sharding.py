from __future__ import annotations

import random
import zlib

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from signalwatch.llm import queries
from signalwatch.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from signalwatch.sources.tables import create_small_table
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, get_executed_plan


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(df):
    for slots in df.toPandas().groupby("shard")["slot"].apply(sorted):
        assert slots == list(range(len(slots)))


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(11)
    shard_counts = [1, 2, 8, 9, 1000, 2**31 - 1]
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    keys_df = create_small_table(spark, zip(keys), "key long")
    assignments_df = keys_df.select(
        "key", *(jump_hash(F.col("key"), n) for n in shard_counts)
    )
    for key, *shards in assignments_df.collect():
        assert shards == [reference_jump_hash(key, n) for n in shard_counts]


def test_adding_shard_rebalances_rows_evenly_to_new_shard_only(spark):
    moved_rows = find_moved_rows(spark.range(45_000), 8, 9, key="id").toPandas()
    assert set(moved_rows["new_shard"]) == {8}
    assert moved_rows["shard"].value_counts().between(540, 710).all()


def test_hot_key_and_edge_cases_get_contiguous_slots_regardless_of_partitioning(spark):
    ids = [None, None, 5, 5, *range(296)]
    docs_df = make_documents(
        spark, (EDGE_CASE_TEXTS * 50)[:299] + ["long " * 200_000], ids
    ).withColumns(
        {
            "source": F.expr("if(doc_id % 3 = 0, 'hot', string(doc_id))"),
            "lane": F.lit("mine"),
            "slot": F.lit("stale"),
        }
    )
    baseline_df, repartitioned_df = (
        assign_shards(docs_df.repartition(n), 4, key="source") for n in (1, 5)
    )
    assert_contiguous_slots(baseline_df)
    assert (
        baseline_df.count() == 300 and baseline_df.exceptAll(repartitioned_df).isEmpty()
    )
    assert (
        baseline_df.where("source = 'hot'").select("shard", "lane").distinct().count()
        == 1
    )
    assert assign_shards(make_documents(spark, []), 4).collect() == []


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500).toDF("doc_id"), 3), str(tmp_path / "out")
    )
    for shard in range(3):
        part_files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for part_file in part_files
            for slot in pq.read_table(part_file)["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


def test_manifest_covers_all_documents_without_python_udfs(spark, sample_tables):
    manifest_df = queries.shard_manifest(spark, sample_tables)
    assert "Python" not in get_executed_plan(
        manifest_df
    ) and "SinglePartition" not in get_executed_plan(manifest_df)
    assert_contiguous_slots(manifest_df)
    assert manifest_df.where("grown_shard NOT IN (shard, 8)").isEmpty()
    docs = pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    bytes_by_id = {doc["doc_id"]: (doc["text"] or "").encode() for doc in docs}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data))
        for doc_id, data in bytes_by_id.items()
    ]
    assert sorted(
        manifest_df.select("doc_id", "size", "text_crc32").collect()
    ) == sorted(expected)
