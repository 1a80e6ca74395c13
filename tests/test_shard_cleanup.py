"""Test that multi-pass training cleans up all of its checkpoints."""

from __future__ import annotations

import numpy as np

from signalwatch.models.shards import Shards
from signalwatch.runtime import shared_folder
from signalwatch.sources import files


def test_superseded_checkpoints_are_removed(spark, monkeypatch):
    class StubTrainer:
        def __init__(self):
            self.order, self.seen = 1, []

        def take(self, total: int) -> None:
            self.seen.append(total)
            self.order = 1 if len(self.seen) < 9 else None

        def result(self) -> list[int]:
            return self.seen

    def list_checkpoints() -> set[str]:
        return {
            name
            for name in files.list_names(spark, shared_folder(spark))
            if "rdd-" in name
        }

    def evict_cache_and_update(*args) -> None:
        checkpoint_counts.append(len(list_checkpoints() - preexisting))
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        original_update(*args)

    preexisting = list_checkpoints()
    checkpoint_counts = []
    original_update = Shards.update
    monkeypatch.setattr("signalwatch.models.shards._UPDATES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(Shards, "update", evict_cache_and_update)
    with Shards(
        spark.range(10), ("id",), 2, lambda _, rows: np.array(rows["id"])
    ) as shards:
        (totals,) = shards.train(
            [StubTrainer()],
            lambda shard, deltas: shard + deltas[0],
            lambda shard, _: {0: shard.sum()},
        )
    assert totals == list(range(55, 145, 10))
    assert 0 < max(checkpoint_counts) <= 3 and list_checkpoints() <= preexisting
