"""Document fingerprints using densified, b-bit, one-permutation MinHash.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash (Li, Owen
and Zhang, 2012). An empty bin copies the first non-empty bin in its own probe sequence
(Shrivastava's optimal densification, 2017). Only the low-order bits are stored, and similarity
estimates correct for the resulting collisions (Li and König, 2010). No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalwatch.functions.scramble import mix64
from signalwatch.llm import arrays
from signalwatch.llm.frames import make_text_udf
from signalwatch.llm.words import Words

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration. Fingerprints are comparable only if their configurations match.

    Shingles are runs of ``shingle_words`` whitespace-separated words, with A-Z lowercased. A
    shorter text is one shingle. The default takes 128 bytes and has a standard error below 0.035.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4
    seed: int = 1

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be a power of two up to 32, and the bins fill whole longs"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the packed bins as ``array<bigint>``, all zeros for nulls or text without words."""
        return make_text_udf(self._of_block, "array<bigint>")(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_differing_bins(a: Column, b: Column) -> Column:
            diff_bits = a.bitwiseXOR(b)
            for power in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    F.shiftrightunsigned(diff_bits, 1 << power)
                )
            return F.bit_count(diff_bits.bitwiseAND(low_bit_mask))

        diff_counts = F.zip_with(left, right, count_differing_bins)
        n_differing = F.aggregate(diff_counts, F.lit(0), lambda acc, x: acc + x)
        return F.when(
            n_differing.isNotNull(),
            F.greatest(
                1 - n_differing / (self.bins * (1 - 0.5**self.bits)), F.lit(0.0)
            ),
        )

    def _of_block(self, texts: pa.Array) -> pa.Array:
        shingles, bounds = Words(texts, lower=True).shingles(self.shingle_words)
        counts = np.diff(bounds)
        hashes = mix64(shingles ^ mix64(np.array([self.seed]))) >> 1
        flat_indices = arrays.counts_to_parent_indices(counts) * self.bins + (
            hashes % self.bins
        ).astype(np.int64)
        min_hashes = np.full((len(texts), self.bins), _EMPTY_BIN, np.uint64)
        np.minimum.at(min_hashes.reshape(-1), flat_indices, hashes)

        # Salt by bin so that bins filled from the same source do not have correlated collisions.
        salted = mix64(
            self._densified(min_hashes, counts > 0) + mix64(np.arange(self.bins))
        )
        salted[counts == 0] = 0
        bit_fields = (salted & np.uint64((1 << self.bits) - 1)).reshape(
            -1, 64 // self.bits
        )
        packed = (
            (bit_fields << np.arange(0, 64, self.bits, np.uint64))
            .sum(axis=1)
            .view(np.int64)
        )
        return arrays.list_array(
            packed, np.arange(len(texts) + 1) * (self.bins * self.bits // 64)
        )

    def _densified(self, min_hashes: np.ndarray, has_words: np.ndarray) -> np.ndarray:
        dense = min_hashes.copy()
        text_idx, bin_idx = np.nonzero((min_hashes == _EMPTY_BIN) & has_words[:, None])
        for source_bins in _probe_sequences(self.bins, self.seed):
            if not len(text_idx):
                break
            dense[text_idx, bin_idx] = probed = min_hashes[
                text_idx, source_bins[bin_idx]
            ]
            text_idx = text_idx[probed == _EMPTY_BIN]
            bin_idx = bin_idx[probed == _EMPTY_BIN]
        return dense


@lru_cache(4)
def _probe_sequences(bins: int, seed: int) -> np.ndarray:
    """Return each bin's probe order, without repeats. Row ``a`` holds the probes of attempt ``a``."""
    random_keys = mix64(
        np.arange(bins * bins, dtype=np.uint64) + mix64(np.array([seed]))
    )
    return np.argsort(random_keys.reshape(bins, bins), axis=0)


def with_fingerprints(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of each full text as ``output_col``, replacing it if it exists.

    All rows are kept, and each fingerprint depends only on the row's text. Null and empty texts
    get an all-zero fingerprint. Empty input returns no rows.
    """
    return docs.withColumn(output_col, minhash.fingerprint(text_col))


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")
    )
