"""Deterministic pseudorandom numbers derived from keys, independent of row partitioning."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def uniform(*keys: int | np.ndarray) -> np.ndarray:
    """Hash each combination of integer keys to a float in [0, 1), with NumPy broadcasting."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        state = mix64(state + GOLDEN_GAMMA + np.asarray(key).astype(np.uint64))
    return (state >> 11).view(np.int64) / float(1 << 53)
