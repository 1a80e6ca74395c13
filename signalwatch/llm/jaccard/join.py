"""Candidate generation, similarity join and near-duplicate clustering for shingle sets.

Similar sets share at least one prefix shingle. Each prefix shingle's posting list is assigned to a
*hub*, the set in that list with the fewest unique shingles. A set is shuffled once per distinct hub
of its lists, usually just once because near-duplicates tend to share a hub. Each hub's candidate
group is split into blocks of bounded size, and :class:`Tile` joins a block or a pair of blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalwatch.llm import arrays
from signalwatch.llm.frames import (
    map_groups,
    deduplicate_by_doc_id,
    aggregate_for_skew_join,
)
from signalwatch.llm.jaccard.components import connected_components
from signalwatch.llm.jaccard.sets import shingle_sets
from signalwatch.llm.jaccard.skipping import Similarity, Tile
from signalwatch.runtime import broadcast_if_small, materialize, scratch_tables

BLOCK_SETS = 1024
# Join cost is quadratic in block size, so blocks compared with only a few sets are kept small.
_SMALL_BLOCK_SETS = 64
# A set uses one extra slot in its block per this many shingles.
_SHINGLES_PER_SLOT = 1024


def similarity_classes(
    docs: DataFrame, rule: Similarity = Similarity(), block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the document's connected component. A document with null
    text or no words forms its own cluster. Rows with a null id are dropped, and for duplicate ids
    the text that sorts last is used. Other columns are ignored, and empty input returns no rows.
    ``block_sets`` limits the number of sets in memory and does not affect the result.

    Identical sets are deduplicated before the join. Each block of a candidate group is first
    joined with the hub. Sets connected to the hub need no further comparison with each other, so
    only the remaining sets are compared with the other blocks.
    """
    return _cluster_near_duplicates(
        deduplicate_by_doc_id(_select_texts(docs)), rule, block_sets
    )


def drop_near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Keep the full row with the smallest id in each cluster from :func:`similarity_classes`."""
    docs = deduplicate_by_doc_id(docs)
    clusters = _cluster_near_duplicates(_select_texts(docs), rule, BLOCK_SETS)
    duplicate_ids = clusters.filter("doc_id != component_id").select("doc_id")
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


def similar_pairs(
    docs: DataFrame, rule: Similarity = Similarity(), block_sets: int = BLOCK_SETS
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    The pairs have set ids ``left_id`` < ``right_id`` and their ``jaccard`` similarity. The mapping
    has ``doc_id``, ``n_shingles`` and ``set_id``, the smallest document id with the same set.
    The pair count is quadratic in the number of near-duplicates, which :func:`similarity_classes`
    avoids. Nulls, empty texts and duplicate ids are handled as in that function.
    """
    with scratch_tables(docs.sparkSession) as store:
        members, sets = shingle_sets(
            deduplicate_by_doc_id(_select_texts(docs)), rule, store
        )
        assignments = _assign_cross_block_tiles(
            _build_candidate_groups(sets, rule).withColumn("attached", F.lit(False)),
            block_sets,
        )
        schema = "left_id long, right_id long, jaccard double"
        pairs = _join_tiles(
            assignments, sets, partial(_find_similar_pairs, rule=rule), schema
        )
        return materialize(pairs.distinct()), materialize(members)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text")


def _cluster_near_duplicates(
    docs: DataFrame, rule: Similarity, block_sets: int
) -> DataFrame:
    find_components = partial(_find_tile_components, rule=rule)
    schema = "hub long, set_id long, places long, is_cut boolean, attached boolean, parent long"
    with scratch_tables(docs.sparkSession) as store:
        members, sets = shingle_sets(docs, rule, store)
        assignments = _assign_intra_block_tiles(
            _build_candidate_groups(sets, rule), min(block_sets, _SMALL_BLOCK_SETS)
        )
        joined = materialize(_join_tiles(assignments, sets, find_components, schema))
        if not joined.filter("is_cut AND NOT attached").isEmpty():
            split_groups = joined.filter("is_cut AND set_id != hub").drop("parent")
            assignments = _assign_cross_block_tiles(split_groups, block_sets)
            joined = joined.union(
                _join_tiles(assignments, sets, find_components, schema)
            )
        edges = joined.filter("parent < set_id").selectExpr("set_id AS node", "parent")
        clusters = members.join(
            connected_components(edges), F.expr("set_id = node"), "left"
        )
        component_id = F.coalesce("parent", "set_id").alias("component_id")
        return materialize(clusters.select("doc_id", "n_shingles", component_id))


def _build_candidate_groups(sets: DataFrame, rule: Similarity) -> DataFrame:
    """Return candidate (``hub``, ``set_id``) pairs, with each set's slot count in ``places``."""
    postings = sets.select(
        "set_id", "size", "n_shared", F.posexplode("prefix").alias("before", "shingle")
    )
    hub_sort_key = F.struct(
        (F.col("size") - F.col("n_shared")).alias("n_unique"), "set_id"
    )
    shingle_stats = aggregate_for_skew_join(
        postings,
        "shingle",
        F.min(hub_sort_key).set_id.alias("hub"),
        F.min("size").alias("smallest"),
        F.count("*").alias("length"),
    )
    is_candidate = rule.links(
        F.col("n_shared") - F.col("before"), F.col("size"), F.col("smallest")
    )
    candidates = postings.join(shingle_stats.filter("length > 1"), "shingle").filter(
        is_candidate
    )
    slots = F.expr(f"1 + n_shared div {_SHINGLES_PER_SLOT} AS places")
    return materialize(candidates.select("hub", "set_id", slots).distinct())


def _assign_intra_block_tiles(candidates: DataFrame, block_sets: int) -> DataFrame:
    """Assign each set to one ``tile`` of its group, replicating the hub to all the group's tiles."""
    n_blocks = F.ceil(F.sum("places") / block_sets).alias("blocks")
    group_sizes = aggregate_for_skew_join(
        candidates, "hub", n_blocks, F.count("*").alias("sets")
    )
    group_sizes = group_sizes.filter("sets > 1").withColumn(
        "is_cut", F.col("blocks") > 1
    )
    assignments = candidates.join(group_sizes, "hub").filter(
        "set_id != hub OR NOT is_cut"
    )
    assignments = assignments.selectExpr(
        "hub", "set_id", "places", "is_cut", "pmod(xxhash64(set_id), blocks) AS tile"
    )
    hub_assignments = group_sizes.filter("is_cut").selectExpr(
        "hub",
        "hub AS set_id",
        "1L AS places",
        "is_cut",
        "explode(sequence(0, blocks - 1)) AS tile",
    )
    return assignments.union(hub_assignments)


def _assign_cross_block_tiles(candidates: DataFrame, block_sets: int) -> DataFrame:
    """Assign sets so that every pair in a group shares a ``tile``, unless both are ``attached``.

    A set is attached if it is already connected to the hub. Unattached sets fill the first blocks
    and attached sets the rest. Tile ``i * blocks + j`` holds unattached block ``i`` and a later
    block ``j``. Attached blocks are about as large as the unattached blocks they are paired with.
    """
    unattached_slots, attached_slots = (
        F.sum(F.when(F.col("attached") == is_attached, F.col("places")).otherwise(0))
        for is_attached in (False, True)
    )
    attached_block_size = F.least(
        F.greatest(unattached_slots, F.lit(_SMALL_BLOCK_SETS)), F.lit(block_sets)
    )
    unattached_blocks = F.ceil(unattached_slots / block_sets)
    attached_blocks = F.ceil(attached_slots / attached_block_size)
    group_sizes = aggregate_for_skew_join(
        candidates,
        "hub",
        unattached_blocks.alias("loose"),
        (unattached_blocks + attached_blocks).alias("blocks"),
    )
    block_expr = """if(attached, loose + pmod(xxhash64(set_id), blocks - loose),
                            pmod(xxhash64(set_id), loose))"""
    return (
        candidates.join(group_sizes.filter("loose > 0"), "hub")
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "other", F.expr("explode(sequence(0, if(attached, loose, blocks) - 1))")
        )
        .filter("other != block OR blocks = 1")
        .withColumn(
            "tile", F.expr("least(block, other) * blocks + greatest(block, other)")
        )
        .drop("loose", "blocks", "block", "other", "attached")
    )


def _join_tiles(
    assignments: DataFrame, sets: DataFrame, func: Callable, schema: str
) -> DataFrame:
    tiled_sets = assignments.join(sets.select("set_id", "size", "shingles"), "set_id")
    return map_groups(tiled_sets, ["hub", "tile"], func, schema)


def _build_tile(sets: pa.Table, rule: Similarity) -> Tile:
    shingles, offsets = arrays.to_bytes_and_offsets(sets["shingles"].combine_chunks())
    return Tile(
        sets["size"].to_numpy(), np.frombuffer(shingles, np.int64), offsets // 8, rule
    )


def _find_tile_components(sets: pa.Table, rule: Similarity) -> list:
    """Label each set with its tile-local component's smallest id and flag the hub's component."""
    ids = sets["set_id"].to_numpy()
    labels = ids.copy()
    for set_idx, neighbours, _ in _build_tile(sets, rule).links():
        if (labels[neighbours] != labels[set_idx]).any():
            labels_to_merge = np.append(labels[neighbours], labels[set_idx])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    is_attached = np.isin(labels, labels[ids == sets["hub"][0].as_py()])
    return [sets["hub"], ids, sets["places"], sets["is_cut"], is_attached, labels]


def _find_similar_pairs(sets: pa.Table, rule: Similarity) -> list:
    ids = sets["set_id"].to_numpy()
    tile = _build_tile(sets, rule)
    pairs = [(ids[:0], ids[:0], np.zeros(0))]
    for set_idx, neighbours, overlaps in tile.links():
        jaccard = overlaps / (tile.sizes[set_idx] + tile.sizes[neighbours] - overlaps)
        set_id = ids[set_idx]
        neighbour_ids = ids[neighbours]
        pairs.append(
            (
                np.minimum(set_id, neighbour_ids),
                np.maximum(set_id, neighbour_ids),
                jaccard,
            )
        )
    return [np.concatenate(column) for column in zip(*pairs)]
