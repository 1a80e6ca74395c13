"""Benchmark decontamination using word-level Wu-Manber multi-pattern search (1994).

The patterns are word n-grams of the benchmark items. The search hashes the block of words at the
end of the current window and looks up the skip distance in a shift table. For most text this is
about the window length minus the block length. When the shift is zero, the block hash selects a
bucket of candidate patterns, which are verified by comparing the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalwatch.llm import arrays
from signalwatch.llm.frames import make_text_udf, unique_column_name
from signalwatch.llm.words import LETTERS_AND_DIGITS, Words
from signalwatch.runtime import materialize

_MATCHES_SCHEMA = (
    "struct<n_words: bigint, hit_words: array<int>, item_ids: array<string>>"
)
_MAX_BLOCK_WORDS = 3
_STRIPE_WORDS = 128
_BYTES_PER_ITEM = 64


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Find all benchmark n-gram matches in the full ``text`` of each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
    pattern is ``window`` consecutive words of an item (``item_id``, ``text``), or the whole item
    if it is shorter. The following columns are added, replacing any with the same name:

    - ``n_words``: the number of words in the document;
    - ``hit_words``: the zero-based positions of the words covered by a match;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings;
    - ``contaminated``: true if at least one word and at least ``min_percent`` of all words match.

    All rows are kept, and each result depends only on the row's text. Null text has no words,
    items without words never match, and a null ``item_id`` is reported as an empty string.
    Duplicate items count once, an empty benchmark flags nothing, and empty input returns no rows.

    A benchmark of up to ``part_bytes`` is broadcast, so the documents are not shuffled. A larger
    one is searched one partition at a time, and the matches are joined back to the documents.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text"
    )
    first_part, *other_parts = _parts(
        items.filter(F.col("text") != "").distinct(), part_bytes
    )
    sc = docs.sparkSession.sparkContext
    matches_col = unique_column_name(docs, "found")
    annotated = docs.withColumn(
        matches_col,
        _match_patterns(sc.broadcast(_PatternIndex(first_part.toArrow(), window))),
    )
    hit_words = F.col(matches_col).hit_words
    item_ids = F.col(matches_col).item_ids
    extra_col = unique_column_name(docs, "more")
    if other_parts:
        extra_matches = _find_matches_by_text(docs, other_parts, window).select(
            F.struct("*").alias(extra_col)
        )
        annotated = annotated.join(
            extra_matches, F.sha2("text", 256) == F.col(extra_col).digest, "left"
        )
        hit_words = F.array_union(
            hit_words, F.coalesce(F.col(extra_col).hit_words, F.array())
        )
        item_ids = F.array_union(
            item_ids, F.coalesce(F.col(extra_col).item_ids, F.array())
        )
    n_hit = F.size(hit_words).cast("long")
    n_words = F.col(matches_col).n_words
    output_columns = {
        "n_words": n_words,
        "hit_words": F.sort_array(hit_words),
        "item_ids": F.sort_array(item_ids),
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * n_words),
    }
    return annotated.withColumns(output_columns).drop(matches_col, extra_col)


def _parts(items: DataFrame, part_bytes: int, depth: int = 0) -> Iterator[DataFrame]:
    """Recursively hash-partition items until each part fits in ``part_bytes`` or has one item."""
    size_expr = F.sum(
        F.octet_length("text") + F.octet_length("item_id") + _BYTES_PER_ITEM
    )
    count, total_bytes = items.agg(F.count("*"), size_expr).first()
    if count <= 1 or total_bytes <= part_bytes:
        yield items
        return
    for bucket in (0, 1):
        in_bucket = (
            F.pmod(F.xxhash64(F.lit(depth), "item_id", "text"), F.lit(2)) == bucket
        )
        yield from _parts(items.filter(in_bucket), part_bytes, depth + 1)


def _find_matches_by_text(
    docs: DataFrame, parts: list[DataFrame], window: int
) -> DataFrame:
    """Merge the matches from all parts by text digest, holding one part in memory at a time."""
    all_matches = None
    for part in parts:
        patterns = docs.sparkSession.sparkContext.broadcast(
            _PatternIndex(part.toArrow(), window)
        )
        matches = docs.select("text", F.inline(F.array(_match_patterns(patterns))))
        matches = matches.filter("size(hit_words) > 0").withColumn(
            "digest", F.sha2("text", 256)
        )
        matches = materialize(
            matches.select("digest", "hit_words", "item_ids").distinct()
        )
        all_matches = matches if all_matches is None else all_matches.union(matches)
        patterns.destroy()
    aggregates = [
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("hit_words", "item_ids")
    ]
    return all_matches.groupBy("digest").agg(*aggregates)


def _match_patterns(patterns: Broadcast) -> Column:
    return make_text_udf(lambda texts: patterns.value.findings(texts), _MATCHES_SCHEMA)(
        "text"
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words(texts, LETTERS_AND_DIGITS, lower=True)


class _PatternIndex:
    """Search index over the n-grams of a set of benchmark items.

    A table's maximum shift is limited by its shortest pattern. Short items therefore go into
    separate tables, one per power-of-two length range, so full-length patterns keep large shifts.
    """

    def __init__(self, items: pa.Table, window: int):
        self.words = _tokenize(items["text"].combine_chunks())
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self.item_ids = encoded_ids.dictionary
        self.id_of_item = encoded_ids.indices.to_numpy()
        counts = self.words.counts
        bounds = self.words.bounds
        window_starts = self.words.window_starts(window)
        groups = [(window_starts, np.full(len(window_starts), window))]
        for power in range(window.bit_length()):
            short_items = np.flatnonzero((counts >> power == 1) & (counts < window))
            groups.append((bounds[short_items], counts[short_items]))
        self.tables = [
            _ShiftTable(self.words, *group) for group in groups if len(group[0])
        ]

    def findings(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        n_ids = max(len(self.item_ids), 1)
        is_hit = np.zeros(len(words.starts), bool)
        text_item_keys = np.zeros(0, np.int64)
        for table in self.tables:
            for text_pos, item_pos, lengths in table.occurrences(words):
                is_hit[arrays.concat_ranges(text_pos, text_pos + lengths)] = True
                item_codes = self.id_of_item[self.words.text_of(item_pos)]
                text_item_keys = np.union1d(
                    text_item_keys, words.text_of(text_pos) * n_ids + item_codes
                )
        hit_indices = np.flatnonzero(is_hit)
        positions = hit_indices - words.bounds[words.text_of(hit_indices)]
        item_offsets = np.searchsorted(
            text_item_keys, np.arange(len(texts) + 1) * n_ids
        )
        columns = {
            "n_words": pa.array(words.counts),
            "hit_words": arrays.list_array(
                positions, np.searchsorted(hit_indices, words.bounds)
            ),
            "item_ids": arrays.list_array(
                self.item_ids.take(text_item_keys % n_ids), item_offsets
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


class _ShiftTable:
    """Wu-Manber shift table and suffix buckets over the first ``reach`` words of each pattern.

    ``reach`` is the length of the shortest pattern.
    """

    _TRIALS_AT_ONCE = 1 << 17

    def __init__(self, words: Words, starts: np.ndarray, lengths: np.ndarray):
        self.words, self.reach = words, int(lengths.min())
        self.block = min(_MAX_BLOCK_WORDS, (self.reach + 1) // 2)
        max_shift = self.reach - self.block + 1
        self.cell_bits = max(16, (16 * len(starts)).bit_length())
        self.shifts = np.full(
            1 << self.cell_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            block_hashes = self._block_hashes(words, starts + self.reach - 1 - shift)
            self.shifts[block_hashes >> (64 - self.cell_bits)] = shift
        keys = self._bucket_keys(words, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.starts = starts[order]
        self.lengths = lengths[order]

    def occurrences(
        self, text: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches as (start in the text, start in the items, length), in words."""
        starts = self._unskipped(text)
        keys = self._bucket_keys(text, starts)
        low = np.searchsorted(self.keys, keys)
        high = np.searchsorted(self.keys, keys, "right")
        batch_bounds = arrays.run_bounds(np.cumsum(high - low) // self._TRIALS_AT_ONCE)
        for batch in map(slice, batch_bounds[:-1], batch_bounds[1:]):
            candidates = arrays.concat_ranges(low[batch], high[batch])
            text_pos = np.repeat(starts[batch], high[batch] - low[batch])
            in_bounds = (
                text_pos + self.lengths[candidates]
                <= text.bounds[text.text_of(text_pos) + 1]
            )
            text_pos = text_pos[in_bounds]
            item_pos = self.starts[candidates[in_bounds]]
            lengths = self.lengths[candidates[in_bounds]]
            is_equal = pc.equal(
                text.spelled(arrays.concat_ranges(text_pos, text_pos + lengths)),
                self.words.spelled(arrays.concat_ranges(item_pos, item_pos + lengths)),
            ).to_numpy(zero_copy_only=False)
            is_match = (
                arrays.run_sums(is_equal, arrays.counts_to_offsets(lengths)) == lengths
            )
            yield text_pos[is_match], item_pos[is_match], lengths[is_match]

    def _unskipped(self, text: Words) -> np.ndarray:
        """Return candidate start positions, using a vectorized scan with one cursor per stripe."""
        cursors = np.arange(self.reach - 1, len(text.starts), _STRIPE_WORDS)
        limits = np.minimum(cursors + _STRIPE_WORDS, len(text.starts))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._block_hashes(text, cursors) >> (64 - self.cell_bits)
            ]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends) - self.reach + 1

    def _bucket_keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Build keys that bucket by suffix block hash and then sort by prefix block hash."""
        suffix_hashes = self._block_hashes(words, starts + self.reach - 1)
        return (
            suffix_hashes << 32
            | self._block_hashes(words, starts + self.block - 1) >> 32
        )

    def _block_hashes(self, words: Words, block_ends: np.ndarray) -> np.ndarray:
        """Hash the blocks that end at the given word indices. Skipped words are never hashed."""
        word_indices = (block_ends[:, None] - np.arange(self.block)).ravel()
        hashes = arrays.hash_spans(
            words.data, words.starts[word_indices], words.stops[word_indices]
        )
        return arrays.sliding_hashes(hashes, self.block)[:: self.block]
