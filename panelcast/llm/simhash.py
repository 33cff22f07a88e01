"""SimHash near-duplicate detection using a byte-position inverted index and a count filter.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index keeps a
posting list of fingerprints for each (position, byte). Pairs are counted across those lists, and
only pairs with a count of at least 8 - d are compared bit by bit.

A single index over the corpus would have only 2,048 posting lists, making the work quadratic. It
is therefore sharded, with no loss of recall: a matching pair has at least half of its shared bytes
in the same half of the fingerprint, and there is a shard for each combination of positions and
values of that many bytes. Those bytes are included in the count, and the shard indexes the rest.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from panelcast.llm.batches import Texts, apply_bucket_kernel, apply_text_kernel
from panelcast.llm.components import find_local_roots, with_component_ids
from panelcast.llm.tables import ROW_KEY, row_key, stored, with_tiles
from panelcast.operators.skew import join_lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BLOCK_ROWS = 2_048

_BYTES = 8
_SHINGLES_PER_BATCH = 65_535
_ROWS_PER_BATCH = 16_384
_PAIR_COUNTS_PER_BATCH = 1 << 20


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text as a bigint.

    A-Z is lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text with too few words forms
    a single shingle. Null text and text with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    def kernel(texts: Texts) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in texts], pa.int64()
        )

    return apply_text_kernel(text, kernel, "bigint")


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return (`doc_id`, `fingerprint`, `component_id`) for each (`doc_id`, `text`) row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest id in the connected component. Ids may be of any orderable type. Fingerprints are
    deduplicated before the search, and shards larger than `block_rows` are split into tiles, which
    does not affect the result.

    Null and empty texts have fingerprint 0 and are matched like any other. Long texts are not
    truncated, and tied bits are 0. Duplicate rows are preserved. Rows with null ids are matched,
    but `component_id` is null only if every id in the component is null. Other columns are ignored,
    and empty input returns no rows.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError(
            f"the distance must be from 0 to {_BYTES - 1} bits, not {max_distance}"
        )
    fingerprints = stored(
        docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("node"))
    )
    nodes = stored(
        fingerprints.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
        )
    )
    component_lookup = stored(
        with_component_ids(
            nodes, find_near_duplicate_edges(nodes, max_distance, block_rows)
        )
        .filter("n_rows > 1 OR component_id IS DISTINCT FROM first_id")
        .select("node", "component_id")
    )
    return join_lookup(fingerprints, component_lookup, ["node"], "left").select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each component, with all its columns.

    Null ids sort last, and exact duplicate rows are reduced to one.
    """
    keyed = docs.select(F.struct(*row_key()).alias("doc_id"), "text")
    canonical_keys = (
        simhash_components(keyed, shingle_words, max_distance)
        .filter("doc_id = component_id")
        .select("doc_id.*")
    )
    rows = docs.select(*row_key(), F.struct("*").alias("row"))
    return (
        rows.join(canonical_keys, ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return (`node`, `other`) edges spanning each component of distinct, similar fingerprints."""
    half = _BYTES // 2
    n_fixed = (_BYTES - max_distance + 1) // 2
    masks = [
        int.from_bytes(
            bytes(255 * (i in positions) for i in range(_BYTES)), "little", signed=True
        )
        for start in (0, half)
        for positions in combinations(range(start, start + half), n_fixed)
    ]
    mask = F.explode(F.array(*(F.lit(mask).cast("long") for mask in masks)))
    shards = nodes.select("node", mask.alias("mask")).withColumn(
        "shard", F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask")))
    )
    tiles = with_tiles(shards, ["shard"], "node", block_rows).select(
        F.xxhash64("shard", "low_block", "high_block").alias("bucket"), "node", "mask"
    )
    kernel = partial(_find_tile_edges, n_fixed=n_fixed, max_distance=max_distance)
    return apply_bucket_kernel(
        tiles, kernel, "node bigint, other bigint", _ROWS_PER_BATCH
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while hashes := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    bits = np.packbits(2 * bit_counts > len(words) - width + 1)
    return int.from_bytes(bits.tobytes(), "big", signed=True)


def _find_tile_edges(
    rows: pa.RecordBatch, tiles: np.ndarray, n_fixed: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    tile_idx = parent_indices(np.diff(tiles))
    order = np.lexsort((rows["node"].to_numpy(), tile_idx))
    fingerprints = rows["node"].to_numpy()[order]
    masks = rows["mask"].to_numpy()[order]
    roots = np.arange(len(fingerprints))
    for left, right, n_shared in _count_shared_bytes(fingerprints, masks, tile_idx):
        is_candidate = n_fixed + n_shared >= _BYTES - max_distance
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = find_local_roots(
            len(fingerprints), roots[left[is_match]], roots[right[is_match]]
        )[roots]
    non_root = fingerprints != fingerprints[roots]
    yield pa.record_batch(
        {"node": fingerprints[non_root], "other": fingerprints[roots[non_root]]}
    )


def _count_shared_bytes(
    fingerprints: np.ndarray, masks: np.ndarray, tile_idx: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of row pairs that share posting lists, with the number shared."""
    is_indexed = masks.view(np.uint8).reshape(-1, _BYTES) == 0
    row_idx, position = np.nonzero(is_indexed)
    term = (tile_idx[row_idx] * _BYTES + position) * 256 + fingerprints.view(np.uint8)[
        is_indexed.ravel()
    ]
    order = np.argsort(term, kind="stable")
    postings = row_idx[order]
    list_offsets = run_offsets(run_start_mask(term[order]))

    # Pair each entry with all later entries in its posting list.
    next_idx = np.argsort(order) + 1
    n_pairs = list_offsets[np.searchsorted(list_offsets, next_idx)] - next_idx
    entry_offsets = lengths_to_offsets(is_indexed.sum(1))
    for probes in bounded_slices(
        lengths_to_offsets(n_pairs)[entry_offsets], _PAIR_COUNTS_PER_BATCH
    ):
        batch = slice(entry_offsets[probes.start], entry_offsets[probes.stop])
        left = np.repeat(row_idx[batch], n_pairs[batch])
        right = postings[concat_ranges(next_idx[batch], n_pairs[batch])]
        pairs, n_shared = np.unique(
            left * len(fingerprints) + right, return_counts=True
        )
        yield *np.divmod(pairs, len(fingerprints)), n_shared
