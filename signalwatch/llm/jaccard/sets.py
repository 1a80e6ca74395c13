"""Build distinct shingle sets for the similarity join, with shingles ordered by corpus frequency.

A corpus has about as many shingles as words, far too many for one row each. They are shuffled as
packed arrays, one per document block and shingle bucket, and counted per bucket. Only shingles
shared with another set are regrouped into their sets. A shingle is identified by its hash: the
low 48 bits are shuffled as its ID, and the remaining bits help to select the bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalwatch.functions.scramble import mix64
from signalwatch.llm import arrays
from signalwatch.llm.frames import (
    map_batches,
    map_groups,
    map_text_blocks,
    select_most_frequent,
    aggregate_for_skew_join,
)
from signalwatch.llm.jaccard.skipping import Similarity
from signalwatch.llm.words import Words
from signalwatch.runtime import broadcast_if_small, shuffle_partitions

_SHINGLE_ID_BYTES = 6
_SHINGLE_ID_BITS = 8 * _SHINGLE_ID_BYTES
_PACKED_SCHEMA = "bucket int, entries binary, owners binary"
_SHINGLES_PER_BUCKET = 1 << 21
_POSTING_BLOCK_BYTES = 1 << 21
# A shingle's rank is its frequency. Hot shingles are too common to count in one bucket, so they are
# detected by sampling occurrences and ranked above the rest. Ranks do not affect the join result.
_HOT_RANK = 1 << 14
_SAMPLED_ONE_IN = 512
_MIN_HOT_SAMPLES = 4
_MAX_HOT_SHINGLES = 1 << 21


class ShingleSets(NamedTuple):
    """Deduplicated shingle sets and the mapping from documents to sets.

    ``members`` has each ``doc_id``, its ``n_shingles`` and its ``set_id``, the minimum ``doc_id``
    among documents with the same set.

    ``sets`` has the sets with enough shared shingles to match: ``set_id``, ``size``, the shared
    ``shingles`` as packed longs, rarest first, and the ``prefix`` used for prefix filtering.
    """

    members: DataFrame
    sets: DataFrame


def shingle_sets(docs: DataFrame, rule: Similarity, store: Callable) -> ShingleSets:
    """Build the shingle sets of documents with unique IDs.

    Scans the texts twice: to deduplicate identical sets, then to count shingle frequencies.
    """
    spark = docs.sparkSession
    schema = "doc_id long, n_shingles long, digest binary, sample array<long>"
    summaries = store(
        map_text_blocks(docs, partial(_summarize_shingle_sets, rule=rule), schema)
    )
    min_ids = aggregate_for_skew_join(
        summaries.filter("n_shingles > 0"), "digest", F.min("doc_id").alias("least")
    )
    members = store(
        summaries.join(min_ids, "digest", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(least, doc_id) AS set_id"
        )
    )
    duplicates = broadcast_if_small(members.filter("doc_id != set_id").select("doc_id"))
    hot = spark.sparkContext.broadcast(
        _find_hot_shingles(summaries.join(duplicates, "doc_id", "left_anti"))
    )

    distinct_sets = members.filter("doc_id = set_id AND n_shingles > 0")
    total_shingles = distinct_sets.agg(F.sum("n_shingles")).first()[0] or 1
    num_partitions = shuffle_partitions(spark)
    buckets = num_partitions * math.ceil(
        total_shingles / num_partitions / _SHINGLES_PER_BUCKET
    )

    def map_buckets(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        return map_groups(
            df.repartitionById(num_partitions, "bucket"), ["bucket"], func, schema
        )

    partition_block = partial(_partition_shingles, rule=rule, hot=hot, buckets=buckets)
    unique_docs = docs.join(duplicates, "doc_id", "left_anti")
    postings = map_text_blocks(
        unique_docs, partition_block, _PACKED_SCHEMA, _POSTING_BLOCK_BYTES
    )
    shared = map_buckets(
        postings,
        partial(_rank_shared_shingles, hot=hot, buckets=buckets),
        _PACKED_SCHEMA,
    )
    sizes = map_batches(
        distinct_sets, partial(_partition_set_sizes, buckets=buckets), _PACKED_SCHEMA
    )
    schema = (
        "set_id long, size long, shingles binary, n_shared long, prefix array<long>"
    )
    sets = map_buckets(shared.union(sizes), partial(_assemble_sets, rule=rule), schema)
    return ShingleSets(members, store(sets))


def _summarize_shingle_sets(block: pa.RecordBatch, rule: Similarity) -> list:
    shingles, bounds = Words(block["text"], lower=True).shingle_sets(rule.shingle_words)
    sizes = np.diff(bounds)
    sums = np.column_stack(
        [arrays.run_sums(x, bounds) for x in (shingles, mix64(shingles))]
    )
    digests = arrays.binary_array(sums, 16 * np.arange(len(bounds)))
    sampling_hashes = shingles + np.repeat(mix64(block["doc_id"].to_numpy()), sizes)
    sample_idx = np.flatnonzero(sampling_hashes < (1 << 64) // _SAMPLED_ONE_IN)
    sample = arrays.list_array(
        _to_shingle_ids(shingles[sample_idx]), np.searchsorted(sample_idx, bounds)
    )
    return [block["doc_id"], sizes, digests, sample]


def _to_shingle_ids(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (1 << _SHINGLE_ID_BITS) - 1


class _HotShingles(NamedTuple):
    """Sorted shingle IDs (``names``) and their ranks, ending with an out-of-range sentinel ID."""

    names: np.ndarray
    ranks: np.ndarray

    def rank_of(self, shingle_ids: np.ndarray) -> np.ndarray:
        """Return the rank of each hot shingle, and 0 for the others."""
        idx = np.searchsorted(self.names, shingle_ids)
        return np.where(self.names[idx] == shingle_ids, self.ranks[idx], 0)


def _find_hot_shingles(summaries: DataFrame) -> _HotShingles:
    counts = summaries.select(F.explode("sample").alias("name")).groupBy("name").count()
    counts = counts.filter(F.col("count") >= _MIN_HOT_SAMPLES)
    hot = (
        select_most_frequent(counts, F.lit(1), _MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("name")
    )
    ranks = _HOT_RANK + (64 * np.log2(hot["count"].to_numpy())).astype(np.int64)
    return _HotShingles(
        np.append(hot["name"].to_numpy(), 1 << _SHINGLE_ID_BITS), np.append(ranks, 0)
    )


def _partition_shingles(
    block: pa.RecordBatch, rule: Similarity, hot: Broadcast, buckets: int
) -> list:
    """Hash-partition shingles into buckets, salting hot ones with their set ID to avoid skew."""
    shingles, bounds = Words(block["text"], lower=True).shingle_sets(rule.shingle_words)
    shingle_ids = _to_shingle_ids(shingles)
    set_ids = np.repeat(block["doc_id"].to_numpy(), np.diff(bounds))
    hot_idx = np.flatnonzero(hot.value.rank_of(shingle_ids))
    shingles[hot_idx] += mix64(set_ids[hot_idx])
    return _pack_buckets(shingles, buckets, shingle_ids, _SHINGLE_ID_BYTES, set_ids)


def _rank_shared_shingles(bucket: pa.Table, hot: Broadcast, buckets: int) -> list:
    """Repartition shared shingles by set ID, packing each rank in the bits above the shingle ID."""
    shingle_ids, set_ids = _unpack_bucket(bucket, _SHINGLE_ID_BYTES)
    order = np.argsort(shingle_ids)
    bounds = arrays.run_bounds(shingle_ids[order])
    counts = np.diff(bounds)
    hot_ranks = hot.value.rank_of(shingle_ids[order[bounds[:-1]]])
    ranks = np.empty_like(shingle_ids)
    ranks[order] = np.repeat(
        np.maximum(np.minimum(counts, _HOT_RANK), hot_ranks), counts
    )
    shared_idx = np.flatnonzero(ranks > 1)
    ranked_ids = ranks[shared_idx] << _SHINGLE_ID_BITS | shingle_ids[shared_idx]
    set_ids = set_ids[shared_idx]
    return _pack_buckets(mix64(set_ids), buckets, ranked_ids, 8, set_ids)


def _partition_set_sizes(sets: pa.RecordBatch, buckets: int) -> list:
    """Partition set sizes by set ID. A size has no rank, so it sorts before the set's shingles."""
    set_ids = sets["set_id"].to_numpy()
    return _pack_buckets(
        mix64(set_ids), buckets, sets["n_shingles"].to_numpy(), 8, set_ids
    )


def _assemble_sets(bucket: pa.Table, rule: Similarity) -> list:
    entries, set_ids = _unpack_bucket(bucket, 8)
    order = np.lexsort((entries, set_ids))
    entries = entries[order]
    bounds = arrays.run_bounds(set_ids[order])
    sizes = entries[bounds[:-1]]
    prefix_lengths = np.diff(bounds) - rule.smallest_partner(sizes)
    candidate_idx = np.flatnonzero(prefix_lengths > 0)
    starts = bounds[candidate_idx] + 1
    stops = bounds[candidate_idx + 1]
    prefix_lengths = prefix_lengths[candidate_idx]
    shingles = entries[arrays.concat_ranges(starts, stops)]
    prefix = entries[arrays.concat_ranges(starts, starts + prefix_lengths)]
    return [
        set_ids[order[starts]],
        sizes[candidate_idx],
        arrays.binary_array(shingles, 8 * arrays.counts_to_offsets(stops - starts)),
        stops - starts,
        arrays.list_array(prefix, arrays.counts_to_offsets(prefix_lengths)),
    ]


def _pack_buckets(
    hashes: np.ndarray,
    buckets: int,
    entries: np.ndarray,
    entry_bytes: int,
    set_ids: np.ndarray,
) -> list:
    """Pack the entries' low bytes and set IDs into one row per non-empty hash bucket.

    Set IDs repeat and are close together, so their deltas compress to about one bit each.
    """
    bucket_ids = ((hashes >> 32) * np.uint64(buckets) >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bounds = arrays.run_bounds(bucket_ids[order])
    set_ids = set_ids[order]
    codec = pa.Codec("zstd")
    deltas = np.diff(set_ids, prepend=0)
    deltas[bounds[:-1]] = set_ids[bounds[:-1]]
    low_bytes = entries[order].view(np.uint8).reshape(-1, 8)[:, :entry_bytes].tobytes()
    return [
        bucket_ids[order[bounds[:-1]]].astype(np.int32),
        arrays.binary_array(low_bytes, entry_bytes * bounds),
        [
            codec.compress(deltas[start:stop], asbytes=True)
            for start, stop in pairwise(bounds)
        ],
    ]


def _unpack_bucket(bucket: pa.Table, entry_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.to_bytes_and_offsets(bucket["entries"].combine_chunks())
    entries = arrays.sliding_uint64(data)[:-1:entry_bytes] & (1 << 8 * entry_bytes) - 1
    sizes = (8 * np.diff(offsets) // entry_bytes).tolist()
    delta_buffers = map(
        pa.Codec("zstd").decompress, arrays.as_list(bucket["owners"]), sizes
    )
    set_ids = [np.cumsum(np.frombuffer(deltas, np.int64)) for deltas in delta_buffers]
    return entries.view(np.int64), np.concatenate(set_ids)
