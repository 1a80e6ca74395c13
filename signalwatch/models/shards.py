"""Sharded training data, cached on the executors between the passes of an iterative fit.

Rows are hash-partitioned into shards of bounded size, and each shard is packed once into NumPy
arrays. Each pass broadcasts the current parameters and aggregates small summaries. This is the only
use of RDDs here, because a DataFrame can neither cache NumPy arrays nor tree-reduce results.

Shards are a pure function of checkpointed rows and broadcast parameters, so Spark recomputes them
exactly if an executor is lost.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from itertools import chain
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalwatch.runtime import run_concurrently, ship_package
from signalwatch.sources import files

_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK
_TASKS_PER_CORE = 4
_SHARDS_PER_TASK = 32
_MERGE_FAN_IN = 16
_UPDATES_PER_CHECKPOINT = 25


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a finite float32 matrix, one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().cast(pa.float32()).to_numpy(zero_copy_only=False)
    return np.nan_to_num(values).reshape(len(vectors), -1)


def add_up(left: Any, right: Any) -> Any:
    """Recursively sum two summaries of dicts, tuples and numbers, keeping unmatched dict keys."""
    if isinstance(left, dict):
        return (
            left
            | right
            | {key: add_up(left[key], right[key]) for key in left if key in right}
        )
    if isinstance(left, tuple):
        return tuple(map(add_up, left, right))
    return left + right


class Learner(Protocol):
    """A model's training state. ``order`` is its request for the next pass, or None when done."""

    order: Any

    def take(self, summary: Any) -> None: ...

    def result(self) -> Any: ...


class Shards:
    """Context manager that hash-partitions ``df`` on ``by`` into ``num_shards`` cached shards.

    ``pack_fn`` converts a shard's number and rows into the value that passes operate on. It must
    sort the rows, as they arrive in arbitrary order. Each pass runs ``tasks`` tasks (by default a
    few per core), adjusted if there are too few or too many shards. When updates are cheaper to
    recompute than to cache, raise ``updates_per_cache`` to cache less often. Each checkpoint writes
    all shards to disk, so ``checkpoints`` can be disabled for fits of only a few dozen updates.
    """

    def __init__(
        self,
        df: DataFrame,
        by: tuple[str | Column, ...],
        num_shards: int,
        pack_fn: Callable[[int, pa.Table], Any],
        tasks: int | None = None,
        updates_per_cache: int = 1,
        checkpoints: bool = True,
    ):
        def serialize_shard(table: pa.Table) -> pa.Table:
            shard = pack_fn(table["shard_no"][0].as_py(), table)
            return pa.table({"shard": [pickle.dumps(shard)]})

        ship_package(df.sparkSession)
        self.count = num_shards
        self._spark = df.sparkSession
        self._context = self._spark.sparkContext
        # Use the fewest tasks that saturate the cluster while bounding the shards per task.
        target_tasks = tasks or _TASKS_PER_CORE * self._context.defaultParallelism
        self._tasks = min(num_shards, max(target_tasks, num_shards // _SHARDS_PER_TASK))
        self._data = self._dealt = (
            df.withColumn(
                "shard_no", F.pmod(F.xxhash64(*by), F.lit(num_shards)).cast("int")
            )
            .repartitionById(self._tasks, "shard_no")
            .groupBy("shard_no")
            .applyInArrow(serialize_shard, "shard binary")
            .rdd.map(lambda row: pickle.loads(row.shard))
            .persist(_STORAGE_LEVEL)
        )
        self._updates = 0
        self._updates_per_cache = updates_per_cache
        self._versions = _RDDCheckpointer(self._spark, self._data)
        self._checkpoints = checkpoints

    def __enter__(self) -> Shards:
        return self

    def __exit__(self, *_) -> None:
        self._versions.release(keep=0)
        self._dealt.cleanShuffleDependencies(blocking=True)

    def train(
        self, learners: list[Learner], follow: Callable, measure: Callable
    ) -> list:
        """Run passes until all learners are done, and return their results.

        In each pass, ``orders`` maps learner index to request. Every shard is replaced with
        ``follow(shard, orders)``, and each learner receives the sum of its entries in
        ``measure(shard, orders)``. Learners stay on the executors and receive summaries through a
        shuffle, so the driver collects only requests and results. With a single shard, each learner
        trains entirely within one task to avoid launching a job per pass.
        """
        if self.count == 1:
            rdds = (
                self._data.map(partial(_train_locally, learner, follow, measure))
                for learner in learners
            )
            return [
                result
                for (result,) in run_concurrently(
                    self._spark, *(rdd.collect for rdd in rdds)
                )
            ]
        num_learners, orders = len(learners), [
            (idx, learner.order) for idx, learner in enumerate(learners)
        ]
        state = self._context.parallelize(enumerate(learners), 1).partitionBy(
            num_learners, int
        )
        checkpointer = _RDDCheckpointer(self._spark, state)
        shuffled_rdds = []
        num_passes = 0
        try:
            while orders := {idx: order for idx, order in orders if order is not None}:
                self.update(follow, orders)
                summaries = self._data.mapPartitions(
                    partial(_emit_summaries, measure, orders)
                )
                shuffled_rdds.append(summaries.partitionBy(num_learners, int))
                # The RDDs are co-partitioned, so the union colocates a learner with its summaries.
                state = state.union(shuffled_rdds[-1]).mapPartitions(
                    _update_learners, preservesPartitioning=True
                )
                should_checkpoint = (
                    num_passes > 0 and num_passes % _UPDATES_PER_CHECKPOINT == 0
                )
                checkpointer.add(state, should_checkpoint)
                orders = state.mapValues(lambda learner: learner.order).collect()
                num_passes += 1
                while should_checkpoint and shuffled_rdds:
                    shuffled_rdds.pop().cleanShuffleDependencies()
                # Until the learners are checkpointed, they may need the previous shard checkpoint.
                self._versions.release(checkpoints=should_checkpoint)
                checkpointer.release()
            return state.map(lambda entry: entry[1].result()).collect()
        finally:
            checkpointer.release(keep=0)

    @contextmanager
    def exchange(
        self,
        map_fn: Callable,
        parameters: Any,
        tasks: int,
        reduce_fn: Callable[[list], bytes],
    ) -> Iterator[DataFrame]:
        """Shuffle the (task index, payload) pairs of ``map_fn(shard, parameters)`` to their tasks.

        Yields a DataFrame with each task's ``result`` from ``reduce_fn(payloads)``. The shuffle
        files are removed after the ``with`` block.
        """
        params_bc = self._context.broadcast(parameters)
        payloads = self._data.flatMap(lambda shard: map_fn(shard, params_bc.value))
        payloads = payloads.partitionBy(tasks, int)
        results = (
            payloads.glom()
            .filter(len)
            .map(lambda pairs: (reduce_fn([p for _, p in pairs]),))
        )
        yield self._spark.createDataFrame(results, "result binary", verifySchema=False)
        payloads.cleanShuffleDependencies(blocking=True)

    def summarize(self, shard_fn: Callable, parameters: Any = None) -> Any:
        """Run one pass and return the sum of ``shard_fn(shard, parameters)`` over all shards."""

        def summarize_partition(shards: Iterator, params: Any) -> Any:
            return reduce(add_up, (shard_fn(shard, params) for shard in shards))

        return self.summarize_by_task(summarize_partition, parameters, add_up)

    def summarize_by_task(
        self, partition_fn: Callable, parameters: Any, merge_fn: Callable
    ) -> Any:
        """Run a pass in which ``partition_fn`` builds one large summary from each task's shards."""
        params_bc = self._context.broadcast(parameters)

        def summarize_if_nonempty(shards: Iterator) -> Iterator:
            for first in shards:
                yield partition_fn(chain([first], shards), params_bc.value)

        summaries = self._data.mapPartitions(summarize_if_nonempty)
        if self._tasks <= _MERGE_FAN_IN:
            result = summaries.reduce(merge_fn)
        else:
            result = summaries.treeReduce(
                merge_fn, math.ceil(math.log(self._tasks, _MERGE_FAN_IN))
            )
        params_bc.destroy()
        self._versions.release()
        return result

    def update(self, shard_fn: Callable, parameters: Any) -> None:
        """Lazily replace every shard with ``shard_fn(shard, parameters)`` during the next pass."""
        params_bc = self._context.broadcast(parameters)
        self._data = self._data.map(lambda shard: shard_fn(shard, params_bc.value))
        self._updates += 1
        should_checkpoint = (
            self._checkpoints and self._updates % _UPDATES_PER_CHECKPOINT == 0
        )
        if should_checkpoint or self._updates % self._updates_per_cache == 0:
            self._versions.add(self._data, should_checkpoint)


class _RDDCheckpointer:
    """Manages the cached and checkpointed versions of an iteratively updated RDD."""

    def __init__(self, spark: SparkSession, initial_rdd: RDD):
        self._spark = spark
        self._cached = [initial_rdd]
        self._checkpointed = []

    def add(self, rdd: RDD, should_checkpoint: bool) -> None:
        self._cached.append(rdd.persist(_STORAGE_LEVEL))
        if should_checkpoint:
            rdd.checkpoint()
            self._checkpointed.append(rdd)

    def release(self, keep: int = 1, checkpoints: bool = True) -> None:
        """Release all but the latest ``keep`` versions, which must already be materialized."""
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while checkpoints and len(self._checkpointed) > keep:
            if checkpoint_dir := self._checkpointed.pop(0).getCheckpointFile():
                files.remove_folder(self._spark, checkpoint_dir)


def _train_locally(
    learner: Learner, follow: Callable, measure: Callable, shard: Any
) -> Any:
    while learner.order is not None:
        orders = {0: learner.order}
        shard = follow(shard, orders)
        learner.take(measure(shard, orders)[0])
    return learner.result()


def _emit_summaries(
    measure: Callable, orders: dict, shards: Iterator
) -> Iterator[tuple]:
    summaries = reduce(add_up, (measure(shard, orders) for shard in shards), {})
    return (
        (learner_idx, _compress_summary(summary))
        for learner_idx, summary in summaries.items()
    )


def _update_learners(entries: Iterator[tuple]) -> Iterator[tuple[int, Learner]]:
    entries = iter(entries)
    learner_idx, learner = next(entries)
    learner.take(
        reduce(add_up, (_decompress_summary(*summary) for _, summary in entries))
    )
    yield learner_idx, learner


def _compress_summary(summary: Any) -> tuple[bytes, int]:
    """Pickle and compress a summary. Byte shuffling makes doubles compress far better."""
    data = pickle.dumps(summary)
    byte_planes = (
        np.frombuffer(data + bytes(-len(data) % 8), np.uint8).reshape(-1, 8).T.copy()
    )
    return pa.compress(byte_planes, "zstd", asbytes=True), byte_planes.size


def _decompress_summary(data: bytes, size: int) -> Any:
    byte_planes = np.frombuffer(pa.decompress(data, size, "zstd"), np.uint8).reshape(
        8, -1
    )
    return pickle.loads(np.stack(byte_planes, axis=1))


class LocalShard:
    """Runs the passes of :class:`Shards` on a single shard already loaded in the current task."""

    def __init__(self, shard: Any):
        self._shard = shard

    def summarize(self, shard_fn: Callable, parameters: Any = None) -> Any:
        return shard_fn(self._shard, parameters)

    def summarize_by_task(
        self, partition_fn: Callable, parameters: Any, merge_fn: Callable
    ) -> Any:
        return partition_fn(iter([self._shard]), parameters)

    def update(self, shard_fn: Callable, parameters: Any) -> None:
        self._shard = shard_fn(self._shard, parameters)
