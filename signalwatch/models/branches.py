"""Distributed inference for trees that are too large to broadcast.

Only the top levels of each tree are broadcast. The subtrees below them (``branches``) stay in
shared storage, grouped into partitions (``part``). Each epoch traverses the top levels, is shuffled
once to each partition holding a subtree it reached, and finishes its traversals there. Hot
partitions are replicated across salt buckets (``lane``), so task size does not grow with the number
of epochs.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalwatch.columns import EPOCH_KEY
from signalwatch.models.shards import as_matrix
from signalwatch.models.trees import Trees
from signalwatch.runtime import (
    broadcast_if_small,
    ship_package,
    shuffle_partitions,
    stored,
)

LANE_EPOCHS = 1 << 17
_PARTITIONS_PER_BROADCAST = 8
_TRAVERSALS_PER_CHUNK = 1 << 15
# A fragment (`piece`) holds a tree's top levels (null `part`) or its subtrees in one partition.
_FRAGMENTS_SCHEMA = "part long, tree_id long, piece binary"


class PartitionedTrees:
    """A table of trees, split on the executors into top levels and subtrees.

    ``sizes`` maps each ``tree_id`` to its node count, and ``parse`` converts table rows into trees
    and per-node values. The top levels total at most ``broadcast_nodes`` nodes, or one node per
    tree if that is larger.
    """

    def __init__(
        self,
        table: DataFrame,
        sizes: Mapping[int, int],
        parse: Callable[[pa.Table], tuple[Trees, np.ndarray]],
        broadcast_nodes: int,
    ):
        ship_package(table.sparkSession)
        ids = sorted(sizes)
        offsets = dict(
            zip(ids, accumulate((sizes[tree_id] for tree_id in ids), initial=0))
        )
        levels = max((broadcast_nodes // len(ids)).bit_length() - 2, 0)
        self._part_nodes = nodes_per_part = max(
            broadcast_nodes // _PARTITIONS_PER_BROADCAST, 1
        )

        def split_tree(row: pa.Table) -> pa.Table:
            tree_id = row["tree_id"][0].as_py()
            part_ids, fragments = zip(
                *_cut(*parse(row), offsets[tree_id], levels, nodes_per_part)
            )
            return pa.table(
                {
                    "part": pa.array(part_ids, pa.int64()),
                    "tree_id": [tree_id] * len(part_ids),
                    "piece": list(map(pickle.dumps, fragments)),
                }
            )

        self._pieces = stored(
            table.groupBy("tree_id").applyInArrow(split_tree, _FRAGMENTS_SCHEMA)
        )
        top_levels = _concat_fragments(self._pieces.filter("part IS NULL").toArrow())
        self._crowns = table.sparkSession.sparkContext.broadcast(top_levels)

    def sum_leaves(
        self, vectors: DataFrame, lane_epochs: int = LANE_EPOCHS
    ) -> DataFrame:
        """Return each stored epoch's key and the sum of its leaf values as ``total``."""
        routed = vectors.select(
            *EPOCH_KEY, "features", F.explode(self._routes()).alias("branches")
        )
        routed = routed.withColumn(
            "part", F.expr(f"branches[0] div {self._part_nodes}")
        )
        buckets = routed.groupBy("part").agg(
            F.ceil(F.count("*") / lane_epochs).alias("lanes")
        )
        buckets = broadcast_if_small(buckets)
        salt = F.pmod(F.xxhash64(*EPOCH_KEY), "lanes")
        salted = (
            routed.join(buckets, "part")
            .withColumn("lane", salt)
            .groupBy("part", "lane")
        )
        replicas = _replicate_to_lanes(self._pieces.join(buckets, "part")).groupBy(
            "part", "lane"
        )
        schema = vectors.select(*EPOCH_KEY, F.lit(0.0).alias("total")).schema
        partial_sums = salted.cogroup(replicas).applyInArrow(_finish_traversals, schema)
        return partial_sums.groupBy(*EPOCH_KEY).agg(F.sum("total").alias("total"))

    def _routes(self) -> Column:
        """Return the IDs of the subtrees that an epoch reaches, as one list per partition."""
        top_levels_bc = self._crowns
        nodes_per_part = self._part_nodes

        @F.arrow_udf("array<array<bigint>>")
        def routes_udf(features: pa.Array) -> pa.Array:
            trees, subtree_ids = top_levels_bc.value
            frontier = [
                trees.leaves(chunk) for chunk in trees.chunks(as_matrix(features))
            ]
            reached = subtree_ids[np.concatenate(frontier)]
            starts = np.flatnonzero(np.diff(reached // nodes_per_part, prepend=-1))
            per_part = pa.ListArray.from_arrays(
                np.append(starts, reached.size), reached.ravel()
            )
            row_offsets = np.searchsorted(
                starts, np.arange(len(reached) + 1) * len(trees.roots)
            )
            return pa.ListArray.from_arrays(row_offsets, per_part)

        return routes_udf("features")


def _cut(
    tree: Trees, values: np.ndarray, node_offset: int, levels: int, nodes_per_part: int
) -> Iterator[tuple[int | None, tuple]]:
    """Yield (partition ID, fragment) pairs for a tree. A subtree's ID is its global node offset."""
    top_nodes = frontier = tree.roots
    for _ in range(levels):
        frontier = np.unique(tree.children[frontier])
        top_nodes = np.union1d(top_nodes, frontier)
    subtree_idx = np.full(len(values), -1)
    level = frontier
    subtree_idx[frontier] = np.arange(len(frontier))
    while len(level := level[tree.children[level, 0] != level]):
        subtree_idx[tree.children[level]] = subtree_idx[level, None]
        level = tree.children[level].ravel()

    order = np.argsort(subtree_idx, kind="stable")[np.count_nonzero(subtree_idx < 0) :]
    starts = np.searchsorted(subtree_idx[order], np.arange(len(frontier)))
    ids = node_offset + starts
    yield None, (
        tree.restricted(top_nodes, tree.roots, levels),
        ids[subtree_idx[top_nodes]],
    )
    parts, offsets = np.unique(ids // nodes_per_part, return_index=True)
    groups = np.split(np.arange(len(frontier)), offsets[1:])
    for part, group, nodes in zip(
        parts.tolist(), groups, np.split(order, starts[offsets[1:]])
    ):
        nodes = np.sort(nodes)
        subtrees = tree.restricted(nodes, frontier[group], max(tree.depth - levels, 0))
        yield part, (subtrees, ids[group], values[nodes])


def _concat_fragments(pieces: pa.Table) -> tuple:
    trees, *arrays = zip(
        *map(pickle.loads, pieces.sort_by("tree_id")["piece"].to_pylist())
    )
    return Trees.joined(trees), *map(np.concatenate, arrays)


def _replicate_to_lanes(pieces: DataFrame) -> DataFrame:
    """Replicate each fragment per ``lane``, in two stages so no single task makes every copy."""
    fanout_df = pieces.withColumn("relays", F.ceil(F.sqrt("lanes")))
    return (
        fanout_df.withColumn("relay", F.expr("explode(sequence(0, relays - 1))"))
        .repartition(
            shuffle_partitions(pieces.sparkSession), "part", "tree_id", "relay"
        )
        .withColumn("lane", F.expr("explode(sequence(relay, lanes - 1, relays))"))
    )


def _finish_traversals(visits: pa.Table, pieces: pa.Table) -> pa.Table:
    trees, subtree_ids, values = _concat_fragments(pieces)
    rows_per_chunk = max(_TRAVERSALS_PER_CHUNK // len(pieces), 1)
    totals = []
    for chunk in visits.to_batches(rows_per_chunk):
        row_indices = chunk["branches"].value_parent_indices().to_numpy()
        roots = trees.roots[
            np.searchsorted(subtree_ids, chunk["branches"].flatten().to_numpy())
        ]
        leaves = trees.descend(as_matrix(chunk["features"]), row_indices, roots)
        totals.append(np.bincount(row_indices, values[leaves]))
    return visits.select(EPOCH_KEY).append_column(
        "total", pa.array(np.concatenate(totals))
    )
