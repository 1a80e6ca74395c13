"""Vectorized word splitting and shingling for a block of texts, with no Python object per word."""

from __future__ import annotations

import re
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from signalwatch.llm import arrays


def build_word_byte_table(pattern: bytes) -> bytes:
    """Build a lookup table of the bytes allowed in a word, from a single-byte regex."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NON_WHITESPACE = build_word_byte_table(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = build_word_byte_table(rb"[0-9A-Za-z\x80-\xFF]")


class Words:
    """The words in a block of texts, indexed consecutively across texts. A null text has no words.

    Word ``i`` is ``data[starts[i]:stops[i]]``, and text ``t`` has ``counts[t]`` words starting at
    index ``bounds[t]``. ``lower`` lowercases only ASCII letters, so offsets are unchanged.
    """

    def __init__(
        self, texts: pa.Array, alphabet: bytes = NON_WHITESPACE, lower: bool = False
    ):
        data, self.offsets = arrays.to_bytes_and_offsets(texts)
        self.data = data.lower() if lower else data
        is_word_byte = np.frombuffer(data.translate(alphabet), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return arrays.hash_spans(self.data, self.starts, self.stops)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_idx, "right") - 1

    def spelled(self, word_idx: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        return self._words_and_gaps.take(2 * word_idx)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within one text."""
        return arrays.concat_ranges(self.bounds[:-1], self.bounds[1:] - width + 1)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, and each text's offsets into them.

        A text shorter than ``width`` words yields one shingle, or none if it has no words.
        """
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        bounds = arrays.counts_to_offsets(counts)
        shingles = np.empty(bounds[-1], np.uint64)
        window_hashes = arrays.sliding_hashes(self.hashes, width)
        shingles[np.repeat(self.counts >= width, counts)] = window_hashes[
            self.window_starts(width)
        ]
        for length in set(self.counts.tolist()).intersection(range(1, width)):
            text_idx = np.flatnonzero(self.counts == length)
            word_hashes = self.hashes[
                arrays.concat_ranges(self.bounds[text_idx], self.bounds[text_idx + 1])
            ]
            shingles[bounds[text_idx]] = arrays.sliding_hashes(word_hashes, length)[
                ::length
            ]
        return shingles, bounds

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`shingles`, but sorted and deduplicated within each text."""
        shingles, bounds = self.shingles(width)
        for start, stop in pairwise(bounds.tolist()):
            shingles[start:stop].sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[bounds] = True
        unique_idx = np.flatnonzero(is_new[:-1])
        return shingles[unique_idx], np.searchsorted(unique_idx, bounds)

    @cached_property
    def _words_and_gaps(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack([self.starts, self.stops]), len(self.data)
        )
        return arrays.binary_array(self.data, boundaries)
