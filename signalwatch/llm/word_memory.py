"""A bounded cache of the words that a task has encoded."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from signalwatch.llm import arrays

_BYTES_PER_WORD = 24
_SLOTS_PER_WORD = 4


class WordCache:
    """A cache of up to ``capacity`` bytes of words and their token ids, with constant-time lookup.

    The cache is direct-mapped: each word hashes to one slot, and a collision overwrites the slot.
    When the cache is full, entries that have had no hits are evicted.
    """

    def __init__(self, capacity: int = 32 << 20):
        max_words = capacity // _BYTES_PER_WORD
        # Words are interleaved with their token ids. Entry 0 is an empty sentinel for unused slots.
        self._data = np.zeros(capacity, np.uint8)
        self._count = 1
        self._offsets = np.zeros(2 * max_words + 1, np.int64)
        self._is_used = np.zeros(max_words, bool)
        self._slots = np.zeros(_SLOTS_PER_WORD * max_words, np.int32)

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of distinct, non-empty words, calling ``encode`` on cache misses."""
        entries = self._slots[self._slots_of(words)]
        is_hit = pc.equal(self._take(2 * entries), words).to_numpy(zero_copy_only=False)
        self._is_used[entries[is_hit]] = True
        cached_ids = self._take(2 * entries[is_hit] + 1)
        new_words = words.filter(~is_hit)
        new_ids = encode(new_words)
        if (n_stored := self._store(new_words, new_ids)) < len(new_words):
            self._forget()
            self._store(new_words[n_stored:], new_ids[n_stored:])
        positions = np.where(
            is_hit, np.cumsum(is_hit), len(cached_ids) + np.cumsum(~is_hit)
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(positions - 1)

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        data, offsets = arrays.to_bytes_and_offsets(words)
        return arrays.hash_spans(data, offsets[:-1], offsets[1:]) % len(self._slots)

    def _take(self, indices: np.ndarray) -> pa.Array:
        return arrays.binary_array(
            self._data, self._offsets[: 2 * self._count + 1]
        ).take(indices)

    def _store(self, words: pa.Array, token_ids: pa.Array, share: float = 1.0) -> int:
        """Insert words up to the fraction ``share`` of capacity, and return the number inserted."""
        interleaved_idx = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        data, offsets = arrays.to_bytes_and_offsets(
            pa.concat_arrays([words, token_ids]).take(interleaved_idx)
        )
        first_entry = self._count
        start = self._offsets[2 * self._count]
        n_within_budget = np.searchsorted(
            start + offsets[2::2], share * len(self._data), "right"
        )
        count = min(int(n_within_budget), int(share * len(self._is_used)) - first_entry)
        self._count += count
        size = offsets[2 * count]
        self._data[start : start + size] = np.frombuffer(data, np.uint8)[:size]
        self._offsets[2 * first_entry : 2 * self._count + 1] = (
            start + offsets[: 2 * count + 1]
        )
        self._slots[self._slots_of(words[:count])] = np.arange(first_entry, self._count)
        return count

    def _forget(self) -> None:
        hit_entries = np.flatnonzero(self._is_used)
        words = self._take(2 * hit_entries)
        token_ids = self._take(2 * hit_entries + 1)
        self._count, self._is_used[:], self._slots[:] = 1, False, 0
        self._store(words, token_ids, share=0.5)
