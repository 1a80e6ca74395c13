"""Set similarity join within one bounded tile, after Wang, Qin, Lin, Zhang and Chang (VLDB 2017).

*Index-level skipping:* each posting list is split into blocks of equal-sized sets, ordered by the
shingle's position in the set. Once a position leaves too few shingles for a match, the rest of the
block is skipped. *Answer-level skipping:* a set that matches a probe set never probes the index
itself. Its overlaps are derived from the probe's, using the few shingles in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from signalwatch.llm import arrays

_LOW_32_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class Similarity:
    """Documents match if their shingle sets have a Jaccard similarity of at least ``percent``.

    Shingles are n-grams of ``shingle_words`` whitespace-separated words, with A to Z lowercased. A
    shorter text is a single shingle, and a text without words never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be 1 to 100 percent"
            )

    def links(self, overlap, size, other_size):
        """Return whether the overlap meets the threshold. Accepts numbers, arrays or columns."""
        return overlap * (100 + self.percent) >= (size + other_size) * self.percent

    def least_overlap(self, size, other_size):
        return -(-(size + other_size) * self.percent // (100 + self.percent))

    def smallest_partner(self, size):
        """Return the minimum size of a matching set, which is also the minimum overlap."""
        return -(-size * self.percent // 100)

    def largest_partner(self, size, overlap):
        return overlap * (100 + self.percent) // self.percent - size


class Tile:
    """An inverted index over sets, built from their ``sizes`` and shared shingles, rarest first.

    Shingles unique to a set are omitted. Being the rarest, they implicitly occupy its first positions.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        shingles: np.ndarray,
        bounds: np.ndarray,
        rule: Similarity,
    ):
        self.sizes = sizes.astype(np.int64)
        self.bounds = bounds
        self.rule = rule
        set_indices = arrays.counts_to_parent_indices(np.diff(bounds))
        order = np.argsort(shingles, kind="stable")
        self.holders = set_indices[order]
        self.holder_bounds = arrays.run_bounds(shingles[order])
        self.shingles = np.empty(len(shingles), np.int64)
        self.shingles[order] = arrays.counts_to_parent_indices(
            np.diff(self.holder_bounds)
        )

        size = self.sizes[set_indices]
        remaining = bounds[set_indices + 1] - np.arange(len(set_indices))
        prefix_idx = np.flatnonzero(rule.links(remaining, size, size))
        block_keys = self.shingles[prefix_idx] << 32 | size[prefix_idx]
        positions = (size - remaining)[prefix_idx]
        order = np.lexsort((positions, block_keys))
        self.block_bounds = arrays.run_bounds(block_keys[order])
        self.blocks = block_keys[order][self.block_bounds[:-1]]
        self.entries = (
            arrays.counts_to_parent_indices(np.diff(self.block_bounds)) << 32
            | positions[order]
        )
        self.entry_owners = set_indices[prefix_idx[order]]

    def links(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each matching pair once, grouped as (set index, matching set indices, overlaps)."""
        is_pending = np.ones(len(self.sizes), bool)
        for probe in np.argsort(-self.sizes, kind="stable").tolist():
            if not is_pending[probe]:
                continue
            is_pending[probe] = False
            candidates = self.candidates(probe)
            candidates = candidates[is_pending[candidates]]
            if not len(candidates):
                continue
            overlaps = self._overlaps_with(probe, candidates)
            is_match = self.rule.links(
                overlaps, self.sizes[probe], self.sizes[candidates]
            )
            if is_match.any():
                yield probe, candidates[is_match], overlaps[is_match]
                yield from self._derived_links(probe, candidates[is_match], is_pending)

    def candidates(self, probe: int) -> np.ndarray:
        """Return the sets no larger than ``probe`` that pass the size and position filters."""
        size = self.sizes[probe]
        shingles = self._shingles_of(probe)
        min_size = self.rule.smallest_partner(size)
        remaining = np.arange(len(shingles), min_size - 1, -1)
        prefix_keys = shingles[: len(remaining)] << 32
        max_sizes = np.minimum(self.rule.largest_partner(size, remaining), size)
        blocks = arrays.concat_ranges(
            np.searchsorted(self.blocks, prefix_keys | min_size),
            np.searchsorted(self.blocks, prefix_keys | max_sizes, "right"),
        )
        set_sizes = self.blocks[blocks] & _LOW_32_MASK
        last_position = set_sizes - self.rule.least_overlap(size, set_sizes)
        skip_from = np.searchsorted(self.entries, blocks << 32 | last_position, "right")
        hits = self.entry_owners[
            arrays.concat_ranges(self.block_bounds[blocks], skip_from)
        ]
        return np.flatnonzero(np.bincount(hits))

    def _derived_links(
        self, probe: int, matches: np.ndarray, is_pending: np.ndarray
    ) -> Iterator:
        probe_shingles = self._shingles_of(probe)
        probe_overlaps = None
        for set_idx in matches.tolist():
            is_pending[set_idx] = False
            if not is_pending.any():
                return
            probe_overlaps = (
                self._held(probe_shingles) if probe_overlaps is None else probe_overlaps
            )
            shingles = self._shingles_of(set_idx)
            added = shingles[~_isin_sorted(shingles, probe_shingles)]
            removed = probe_shingles[~_isin_sorted(probe_shingles, shingles)]
            overlaps = probe_overlaps + self._held(added) - self._held(removed)
            is_match = is_pending & self.rule.links(
                overlaps, self.sizes[set_idx], self.sizes
            )
            if is_match.any():
                yield set_idx, np.flatnonzero(is_match), overlaps[is_match]

    def _shingles_of(self, set_idx: int) -> np.ndarray:
        return self.shingles[self.bounds[set_idx] : self.bounds[set_idx + 1]]

    def _overlaps_with(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        in_probe = np.zeros(len(self.holder_bounds), bool)
        in_probe[self._shingles_of(probe)] = True
        starts = self.bounds[candidates]
        stops = self.bounds[candidates + 1]
        in_both = in_probe[self.shingles[arrays.concat_ranges(starts, stops)]]
        return arrays.run_sums(in_both, arrays.counts_to_offsets(stops - starts))

    def _held(self, shingles: np.ndarray) -> np.ndarray:
        """Count how many of the given shingles each set contains."""
        entries = arrays.concat_ranges(
            self.holder_bounds[shingles], self.holder_bounds[shingles + 1]
        )
        return np.bincount(self.holders[entries], minlength=len(self.sizes))


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
