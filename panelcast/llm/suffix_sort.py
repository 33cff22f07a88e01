"""NumPy kernels for finding duplicate windows: anchor selection and depth-limited radix sort."""

import numpy as np

from panelcast.llm.arrays import (
    HASH_COMBINE_MULTIPLIER,
    HASH_MIX_MULTIPLIER,
    parent_indices_at,
    parent_indices,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from panelcast.llm.batches import Texts

MAX_WINDOW = 1 << 16

_DIGIT_BYTES = 8
_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64((1 << 17) - 1)


def find_anchor_runs(
    texts: Texts, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return (text index, start, window count, anchor) for each run of windows sharing an anchor.

    A window's anchor is its minimizer: the smallest hash among its substrings of length
    `anchor_bytes`, taking the leftmost on a tie. Equal windows have the same anchor at the same
    offset, so they are never in the same run.
    """
    n_windows = len(texts.data) - window + 1
    if n_windows < 1:
        return (np.zeros(0, np.int64),) * 4
    digits = _digit_view(texts.data, "<u8")
    starts, anchors = [], []
    for start in range(0, n_windows, _WINDOWS_PER_BATCH):
        hashes = _substring_hashes(
            digits[start:][: _WINDOWS_PER_BATCH + window - 1], anchor_bytes
        )
        packed_keys = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(packed_keys, window - anchor_bytes + 1)
        changes = np.flatnonzero(run_start_mask(minimizers))
        starts.append(start + changes)
        anchors.append(hashes[minimizers[changes] & _POSITION_MASK])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors).view(np.int64)

    # The texts were scanned as one buffer, so drop the windows that cross a text boundary.
    boundaries = np.concatenate(
        [starts, texts.offsets, texts.offsets - window + 1]
    ).clip(0, n_windows)
    boundaries.sort(kind="stable")
    boundaries = boundaries[run_start_mask(boundaries)]
    text_idx = parent_indices_at(texts.offsets, boundaries[:-1])
    in_bounds = boundaries[:-1] + window <= texts.offsets[text_idx + 1]
    text_idx = text_idx[in_bounds]
    start = boundaries[:-1][in_bounds]
    count = np.diff(boundaries)[in_bounds]
    return (
        text_idx,
        start - texts.offsets[text_idx],
        count,
        anchors[parent_indices_at(starts, start)],
    )


def radix_sort(
    data: np.ndarray, suffixes: np.ndarray, bucket_offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of each bucket by their first `depth` bytes, most significant digit first.

    A digit is eight bytes. Each pass reorders only the groups whose members differ in that digit.
    Returns the sort order and the offsets within it of the groups that remain tied.
    """
    digits = _digit_view(data, ">u8")
    order = np.arange(len(suffixes))
    suffixes = suffixes.copy()
    is_group_start = np.zeros(len(suffixes), bool)
    is_group_start[bucket_offsets[:-1]] = True
    for offset in range(0, depth, _DIGIT_BYTES):
        digit = digits[offset:][suffixes] >> np.uint64(
            8 * max(0, offset + _DIGIT_BYTES - depth)
        )
        mismatches = np.flatnonzero(run_start_mask(digit) & ~is_group_start)
        if len(mismatches):
            group_offsets = run_offsets(is_group_start)
            groups_to_split = parent_indices_at(group_offsets, mismatches)
            groups_to_split = groups_to_split[run_start_mask(groups_to_split)]
            sizes = group_offsets[groups_to_split + 1] - group_offsets[groups_to_split]
            members = concat_ranges(group_offsets[groups_to_split], sizes)
            sorted_members = members[
                np.lexsort((digit[members], parent_indices(sizes)))
            ]
            order[members], suffixes[members] = (
                order[sorted_members],
                suffixes[sorted_members],
            )
            is_group_start[members] |= run_start_mask(digit[sorted_members])
    return order, run_offsets(is_group_start)


def _digit_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the eight bytes starting at each position as one integer, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def _substring_hashes(digits: np.ndarray, length: int) -> np.ndarray:
    mixed = digits << np.uint64(8 * max(0, _DIGIT_BYTES - length))
    mixed *= HASH_MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    hashes = mixed[: len(digits) - length + 1] * HASH_COMBINE_MULTIPLIER
    for offset in range(_DIGIT_BYTES, length, _DIGIT_BYTES):
        hashes += mixed[min(offset, length - _DIGIT_BYTES) :][: len(hashes)]
        hashes *= HASH_COMBINE_MULTIPLIER
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
