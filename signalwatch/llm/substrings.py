"""Substring deduplication using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum-hash n-gram in each window of
``min_words`` words as its *anchor*, so equal windows have equal anchors. Each occurrence of an
anchor is joined only to its first occurrence in the corpus, avoiding an all-pairs join. These seeds
are extended word by word in both directions, and matches that reach the minimum length are kept.

Later documents can share more context around an anchor with each other than with its first
occurrence. Where contexts diverge like this, every window that selected the anchor is reseeded as
its own anchor, so no duplicate is missed and the cost stays linear however frequent a passage is.
Words and anchors are compared by 64-bit hashes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalwatch.functions.scramble import GOLDEN_GAMMA, mix64
from signalwatch.llm import arrays
from signalwatch.llm.frames import (
    BLOCK_BYTES,
    map_text_blocks,
    deduplicate_by_doc_id,
    aggregate_for_skew_join,
    iter_text_blocks,
)
from signalwatch.llm.words import Words
from signalwatch.runtime import materialize, scratch_tables

# [start, stop) is the word span of the windows that selected the anchor; context is its hash.
_ANCHORS_SCHEMA = """doc_id long, anchor long, position int, start int, stop int,
              byte_start int, byte_stop int, context long"""
_REPEATS_SCHEMA = "doc_id long, start int, stop int, source_id long, source_start int"
_POSITION_MASK = np.uint64((1 << 32) - 1)


def find_repeats(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Find passages of at least ``min_words`` words that also occur in a document with a lower id.

    Words are split on ASCII whitespace, not normalized, and indexed from 0. Each row means that
    words ``[start, stop)`` of ``doc_id`` also occur in ``source_id`` at ``source_start``.
    Together the spans cover exactly the windows found in an earlier document. They overlap where a
    passage switches from one source to another. Repeats within a single document are ignored.
    ``anchor_words`` does not affect coverage. Nulls and duplicate ids are handled as in
    :func:`remove_repeats`.
    """
    return _find_repeated_spans(_texts_by_id(docs), min_words, anchor_words)


def remove_repeats(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Remove the passages found by :func:`find_repeats`, keeping each only in its first document.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``n_words`` before removal and
    ``n_removed``. Words are removed with their trailing whitespace; other text is unchanged.

    Null text is treated as empty. Rows with a null id are dropped, and duplicate ids keep the row
    with the greatest text. Other columns are ignored. Empty input gives empty output.
    """
    docs = _texts_by_id(docs)
    spans = (
        _find_repeated_spans(docs, min_words, anchor_words)
        .groupBy("doc_id")
        .agg(_collect_spans())
    )
    schema = "doc_id long, text string, n_words long, n_removed long"
    return map_text_blocks(docs.join(spans, "doc_id", "left"), _cut, schema)


def _texts_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate texts by id. All joins with the texts reuse this plan to share one shuffle."""
    return deduplicate_by_doc_id(docs.select(F.col("doc_id").cast("long"), "text"))


def _collect_spans() -> Column:
    return F.collect_list(F.struct("start", "stop")).alias("spans")


def _find_repeated_spans(
    docs: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    winnow = partial(
        _winnow, min_words=min_words, anchor_words=min(anchor_words, min_words)
    )
    with scratch_tables(docs.sparkSession) as store:
        shared_anchors = materialize(
            _with_first_occurrence(
                store(map_text_blocks(docs, winnow, _ANCHORS_SCHEMA))
            )
        )

    divergent_df = shared_anchors.filter("occurrences > 2 AND context != first.context")
    divergent_df = docs.join(
        divergent_df.groupBy("doc_id").agg(_collect_spans()), "doc_id"
    )
    window_anchors = map_text_blocks(
        divergent_df,
        partial(_full_window_anchors, min_words=min_words),
        _ANCHORS_SCHEMA,
    )
    seeds = shared_anchors.unionByName(_with_first_occurrence(window_anchors)).filter(
        "first.doc_id < doc_id"
    )

    # Chain seeds with the same document pair and alignment offset so they share one source excerpt.
    chains = seeds.groupBy(
        F.col("doc_id").alias("target_id"),
        F.col("first.doc_id").alias("source_id"),
        (F.col("position") - F.col("first.position")).alias("shift"),
    ).agg(
        F.collect_list("first.position").alias("seeds"),
        F.min("first.start").alias("source_start"),
        F.min("first.byte_start").alias("byte_start"),
        F.max("first.byte_stop").alias("byte_stop"),
    )
    excerpt = F.expr(
        "substr(binary(text), byte_start + 1, byte_stop - byte_start) AS excerpt"
    )
    chain = F.struct("source_id", "source_start", "shift", "seeds", excerpt)
    excerpts = (
        chains.join(docs, F.col("source_id") == F.col("doc_id"))
        .select(F.col("target_id").alias("doc_id"), chain.alias("chain"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("chain").alias("chains"))
    )
    extend = partial(_extend_matches, min_words=min_words)
    return map_text_blocks(docs.join(excerpts, "doc_id"), extend, _REPEATS_SCHEMA)


def _with_first_occurrence(anchors: DataFrame) -> DataFrame:
    """Keep anchors found in multiple documents, and join each occurrence to the ``first`` one."""
    occurrence = F.struct(
        "doc_id", "position", "start", "byte_start", "byte_stop", "context"
    )
    anchor_stats = aggregate_for_skew_join(
        anchors,
        "anchor",
        F.min(occurrence).alias("first"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("occurrences"),
    )
    return anchors.join(anchor_stats.filter("first.doc_id < last_id"), "anchor").select(
        "doc_id", "position", "start", "stop", "context", "occurrences", "first"
    )


def _winnow(block: pa.RecordBatch, min_words: int, anchor_words: int) -> list:
    words = Words(block["text"])
    hashes = arrays.sliding_hashes(words.hashes, anchor_words)
    # Pack the position into the low bits so a window's minimum locates its leftmost minimum hash.
    packed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    window_starts = words.window_starts(min_words)
    minima = arrays.sliding_minima(packed_hashes, min_words - anchor_words + 1)[
        window_starts
    ]
    runs = arrays.run_bounds(minima)
    positions = (minima[runs[:-1]] & _POSITION_MASK).astype(np.int64)
    starts = window_starts[runs[:-1]]
    stops = window_starts[runs[1:] - 1] + min_words
    # A run's first and last windows overlap at the anchor, so together they cover all its words.
    window_hashes = arrays.sliding_hashes(words.hashes, min_words)
    contexts = (
        window_hashes[starts] * GOLDEN_GAMMA
        + window_hashes[stops - min_words]
        + mix64(stops - starts)
    )
    return _build_anchor_rows(
        block, words, hashes[positions], positions, starts, stops, contexts
    )


def _full_window_anchors(block: pa.RecordBatch, min_words: int) -> list:
    words = Words(block["text"])
    span_starts, span_stops = _span_word_offsets(block, words)
    starts = arrays.concat_ranges(span_starts, span_stops - min_words + 1)
    hashes = arrays.sliding_hashes(words.hashes, min_words)[starts]
    no_context = np.zeros_like(hashes)
    return _build_anchor_rows(
        block, words, hashes, starts, starts, starts + min_words, no_context
    )


def _build_anchor_rows(
    block, words: Words, anchors, positions, starts, stops, contexts
) -> list:
    doc_idx = words.text_of(positions)
    word_offsets = [
        offset - words.bounds[doc_idx] for offset in (positions, starts, stops)
    ]
    byte_offsets = [
        offset - words.offsets[doc_idx]
        for offset in (words.starts[starts], words.stops[stops - 1])
    ]
    doc_ids = block["doc_id"].take(doc_idx)
    return [
        doc_ids,
        anchors.view(np.int64),
        *word_offsets,
        *byte_offsets,
        contexts.view(np.int64),
    ]


def _span_word_offsets(block: pa.RecordBatch, words: Words) -> list[np.ndarray]:
    """Return the starts and stops of all ``spans`` as block-relative word offsets."""
    first_word = np.repeat(
        words.bounds[:-1], block["spans"].value_lengths().fill_null(0)
    )
    return [
        first_word + boundary.to_numpy()
        for boundary in block["spans"].flatten().flatten()
    ]


def _extend_matches(block: pa.RecordBatch, min_words: int) -> list:
    """Extend chains in batches, since a text's excerpts can be many times its own size."""
    doc_idx = arrays.counts_to_parent_indices(
        block["chains"].value_lengths().to_numpy()
    )
    target_words = Words(block["text"])
    chains = block["chains"].flatten()
    batches = iter_text_blocks(chains.field("excerpt"), BLOCK_BYTES)
    matches = [
        _extend_chains(target_words, doc_idx[batch], chains[batch], min_words)
        for batch in batches
    ]
    doc_idx, *repeats = map(np.concatenate, zip(*matches))
    return [block["doc_id"].take(doc_idx), *repeats]


def _extend_chains(
    target_words: Words, doc_idx: np.ndarray, chains: pa.StructArray, min_words: int
) -> list:
    """Align each excerpt with its target, and extend each seed both ways until a mismatch."""
    source_ids, source_starts, shifts, seeds, excerpts = chains.flatten()
    excerpt_words = Words(excerpts)
    source_offsets = source_starts.to_numpy() - excerpt_words.bounds[:-1]
    target_offsets = source_offsets + shifts.to_numpy()

    chain_idx = arrays.counts_to_parent_indices(excerpt_words.counts)
    target_pos = np.arange(len(chain_idx)) + target_offsets[chain_idx]
    is_match = (target_pos >= 0) & (
        target_pos < target_words.counts[doc_idx[chain_idx]]
    )
    is_match &= (
        target_words.hashes.take(
            target_pos + target_words.bounds[doc_idx[chain_idx]], mode="clip"
        )
        == excerpt_words.hashes
    )
    mismatches = np.concatenate([[-1], np.flatnonzero(~is_match), [len(chain_idx)]])

    chain_idx = arrays.counts_to_parent_indices(seeds.value_lengths().to_numpy())
    next_mismatch = np.searchsorted(
        mismatches, seeds.flatten().to_numpy() - source_offsets[chain_idx]
    )
    left = np.maximum(
        mismatches[next_mismatch - 1] + 1, excerpt_words.bounds[chain_idx]
    )
    right = np.minimum(mismatches[next_mismatch], excerpt_words.bounds[chain_idx + 1])
    match_idx = np.unique(left, return_index=True)[1]
    match_idx = match_idx[right[match_idx] - left[match_idx] >= min_words]
    chain_idx = chain_idx[match_idx]
    left = left[match_idx]
    right = right[match_idx]
    sources = source_ids.to_numpy()[chain_idx]
    shift = target_offsets[chain_idx]
    return [
        doc_idx[chain_idx],
        left + shift,
        right + shift,
        sources,
        left + source_offsets[chain_idx],
    ]


def _cut(block: pa.RecordBatch) -> list:
    words = Words(block["text"])
    is_removed = np.zeros(len(words.starts), bool)
    is_removed[arrays.concat_ranges(*_span_word_offsets(block, words))] = True
    removed_idx = np.flatnonzero(is_removed)
    starts = words.starts[removed_idx]
    next_starts = np.append(words.starts, len(words.data))[removed_idx + 1]
    stops = np.minimum(next_starts, words.offsets[words.text_of(removed_idx) + 1])
    remaining_bytes = np.delete(
        np.frombuffer(words.data, np.uint8), arrays.concat_ranges(starts, stops)
    )
    removed_before = np.searchsorted(removed_idx, words.bounds)
    offsets = words.offsets - arrays.counts_to_offsets(stops - starts)[removed_before]
    texts = arrays.binary_array(remaining_bytes, offsets)
    return [block["doc_id"], texts, words.counts, np.diff(removed_before)]
