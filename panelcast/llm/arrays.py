"""Index arithmetic for ragged arrays: many short lists flattened into one NumPy array."""

from collections.abc import Iterator

import numpy as np

# Odd multipliers with well-distributed bits: 2^64 over the golden ratio, and one from SplitMix64.
HASH_MIX_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
HASH_COMBINE_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for every element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def parent_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each given position in the flattened array."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a run-start mask to run offsets, including the final end offset."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of lists totalling at most `limit` elements; an oversized list gets its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(parent_indices_at(offsets, offsets[start] + limit)))
        yield slice(start, stop)
        start = stop
