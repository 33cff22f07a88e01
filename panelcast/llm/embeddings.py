"""Near-duplicate detection for embeddings using collision-counting locality-sensitive hashing (LSH).

Unit vectors are projected onto random directions, and each projection is sorted. A vector
*collides* with those in a window centred on it. Similar vectors collide on most projections and
dissimilar ones on few, so only pairs that reach a collision threshold are verified by exact cosine
similarity. That threshold is the highest that still meets the target recall at `min_cosine`.

Collisions are counted within LSH buckets (cells) of bounded size. A label too large for one bucket
is partitioned by the signs of additional projections, using as many independent hash tables (deals)
as the recall requires. A pair is evaluated only in the first table where it shares a bucket, so
candidate pairs never need to be shuffled for deduplication.
"""

from dataclasses import dataclass
from math import acos, ceil, comb, erf, log, log1p, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import collect_lists_by_row
from panelcast.llm.components import find_local_roots, with_component_ids
from panelcast.llm.tables import stored, with_tiles
from panelcast.operators.skew import join_lookup

# Window half-width, in standard deviations of the projected distance of a pair at `min_cosine`.
_SEARCH_RADIUS_FACTOR = 1.75
_VECTOR_HASH_COLUMNS = ["hash_a", "hash_b"]
_BLOCKING_COLUMNS = ["label", "n_dimensions"]


@dataclass(frozen=True)
class LshSearch:
    """LSH search that finds pairs at `min_cosine` with probability `recall`, higher if closer."""

    min_cosine: float = 0.93
    recall: float = 0.999
    n_projections: int = 32
    cell_rows: int = 1_024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("the cosine and the recall must lie between 0 and 1")
        if not (1 <= self.n_projections <= 255 and 1 <= self.cell_rows <= 8_192):
            raise ValueError(
                "there can be 1 to 255 projections and 1 to 8,192 rows in a cell"
            )

    @property
    def _allowed_miss(self) -> float:
        """False-negative budget per stage, split evenly between bucketing and collision counting."""
        return (1 - self.recall) / 2

    @property
    def min_collisions(self) -> int:
        n = self.n_projections
        collision_prob = erf(_SEARCH_RADIUS_FACTOR / sqrt(2))
        miss_prob = 0.0
        for k in range(n):
            miss_prob += (
                comb(n, k) * collision_prob**k * (1 - collision_prob) ** (n - k)
            )
            if miss_prob > self._allowed_miss:
                return k
        return n

    def n_deals(self, n_bits: int) -> int:
        """Return the number of hash tables needed when each has 2 ** n_bits buckets."""
        same_bucket_prob = (1 - acos(self.min_cosine) / pi) ** n_bits
        return ceil(log(self._allowed_miss) / log1p(-same_bucket_prob)) if n_bits else 1

    def cells(self, unit_vectors: np.ndarray, n_bits: int) -> np.ndarray:
        """Return each vector's bucket id in each hash table."""
        n_tables = self.n_deals(n_bits)
        signs = self._project(unit_vectors, n_tables * n_bits, stream=1) > 0
        return signs.reshape(len(unit_vectors), n_tables, n_bits) @ (
            1 << np.arange(n_bits)
        )

    def collisions(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the projections on which each candidate falls within each query's window."""
        radius = _SEARCH_RADIUS_FACTOR * sqrt(2 - 2 * self.min_cosine)
        counts = np.zeros((len(queries), len(candidates)), np.uint8)
        projections = (
            self._project(x, self.n_projections, stream=0).T
            for x in (queries, candidates)
        )
        for centres, values in zip(*projections):
            sorted_values = np.sort(values)
            rank = np.searchsorted(sorted_values, values).astype(np.uint16)
            start = np.searchsorted(sorted_values, centres - radius).astype(np.uint16)[
                :, None
            ]
            end = np.searchsorted(sorted_values, centres + radius, "right").astype(
                np.uint16
            )[:, None]
            # Ranks before the window wrap around in uint16, so one comparison checks both bounds.
            counts += (rank - start < end - start).view(np.uint8)
        return counts

    def _project(
        self, unit_vectors: np.ndarray, n_directions: int, stream: int
    ) -> np.ndarray:
        """Project onto random directions, quantized so sums are exact and equal across tasks."""
        rng = np.random.default_rng([self.seed, stream])
        directions = np.rint(
            rng.standard_normal((unit_vectors.shape[1], n_directions)) * 2**12
        )
        return np.rint(unit_vectors * 2**24) @ directions / 2**36


def embedding_components(
    vectors_df: DataFrame, search: LshSearch = LshSearch()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns (`vec_id`, `n_links`, `component_id`, `kept`) for each (`vec_id`, `embedding`, `label`)
    row. Vectors with the same label and dimension (of any size) are linked if the search finds them
    and their double-precision cosine similarity meets its threshold. `n_links` counts the other
    directly linked rows, `component_id` is the smallest id in the component, and `kept` is true if
    that is the row's own id.

    Identical vectors are searched once and always linked, so duplicate rows link to each other. A
    row has no links if its label is null, or if its vector is null, empty, zero or has a null or
    non-finite element. A null id can be linked but never identifies a component, and is kept only
    if all ids in its component are null. Other columns are ignored, and empty input returns no rows.
    """
    is_valid = F.col("label").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    hash_cols = [
        F.when(is_valid, F.xxhash64(F.lit(name), "label", "embedding")).alias(name)
        for name in _VECTOR_HASH_COLUMNS
    ]
    hashed_df = vectors_df.select("vec_id", "label", "embedding", *hash_cols)
    distinct_df = stored(
        hashed_df.dropna(subset=_VECTOR_HASH_COLUMNS[:1])
        .groupBy(_VECTOR_HASH_COLUMNS)
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("n_rows"),
            F.first("label").alias("label"),
            F.first("embedding").alias("embedding"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges_df = stored(_find_edges_in_cells(distinct_df, search))
    degrees_df = edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components_df = stored(
        with_component_ids(
            distinct_df.drop("label", "embedding"), edges_df.select("node", "other")
        )
        .join(degrees_df, "node", "left")
        .selectExpr(
            *_VECTOR_HASH_COLUMNS,
            "component_id",
            "coalesce(n_links, 0) + n_rows - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    # Salt the null join keys of invalid rows to avoid skew; the salted keys match nothing.
    salted_keys = {
        name: F.coalesce(name, F.xxhash64("vec_id")) for name in _VECTOR_HASH_COLUMNS
    }
    salted_df = hashed_df.select("vec_id", *_VECTOR_HASH_COLUMNS).withColumns(
        salted_keys
    )
    component_id = F.coalesce("component_id", "vec_id")
    return join_lookup(salted_df, components_df, _VECTOR_HASH_COLUMNS, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _find_edges_in_cells(distinct_df: DataFrame, search: LshSearch) -> DataFrame:
    """Return each linked `node` per tile, with its linked row count and local root (`other`)."""

    def assign_buckets(vectors: pa.Array, n_bits: pa.Array) -> pa.Array:
        group_keys = np.column_stack(
            [vectors.value_lengths().to_numpy(), n_bits.to_numpy()]
        )
        row_indices, buckets = [], []
        for key in np.unique(group_keys, axis=0):
            group_indices = np.flatnonzero((group_keys == key).all(1))
            group_buckets = search.cells(
                _l2_normalize(vectors.take(group_indices)), int(key[1])
            )
            row_indices.append(np.repeat(group_indices, group_buckets.shape[1]))
            buckets.append(group_buckets.ravel())
        return collect_lists_by_row(
            np.concatenate(row_indices), len(vectors), pa.array(np.concatenate(buckets))
        )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile.sort_by("node"), search)

    nodes_df = distinct_df.select(
        "node",
        "n_rows",
        "label",
        "embedding",
        F.size("embedding").alias("n_dimensions"),
    )
    # Bucket sizes are uneven, so target a 50% load factor.
    n_bits = F.ceil(F.log2(2 * F.col("count") / search.cell_rows)).alias("n_bits")
    large_groups_df = (
        nodes_df.groupBy(_BLOCKING_COLUMNS)
        .count()
        .filter(F.col("count") > search.cell_rows)
    )
    sized_df = join_lookup(
        nodes_df,
        stored(large_groups_df.select(*_BLOCKING_COLUMNS, n_bits)),
        _BLOCKING_COLUMNS,
        "left",
    )
    buckets = F.arrow_udf(assign_buckets, "array<bigint>")("embedding", "n_bits")
    bucketed_df = stored(sized_df.fillna({"n_bits": 0}).withColumn("cells", buckets))
    exploded_df = bucketed_df.select(
        "*", F.posexplode("cells").alias("deal", "cell")
    ).drop("cells")
    bucket_keys = [*_BLOCKING_COLUMNS, "deal", "cell"]
    tile_keys = [*bucket_keys, "low_block", "high_block"]
    return (
        with_tiles(exploded_df, bucket_keys, "node", search.cell_rows)
        # Rows may already be partitioned by bucket, which would put all its tiles in one task.
        .repartition(*tile_keys)
        .groupBy(tile_keys)
        .applyInArrow(find_edges, "node bigint, other bigint, n_links bigint")
    )


def _find_tile_edges(tile: pa.Table, search: LshSearch) -> pa.Table:
    table_idx, n_bits, low_block, high_block = (
        tile[name][0].as_py() for name in ("deal", "n_bits", "low_block", "high_block")
    )
    nodes, n_rows, block = (
        tile[name].to_numpy() for name in ("node", "n_rows", "block")
    )
    unit_vectors = _l2_normalize(tile["embedding"].combine_chunks())
    left = np.flatnonzero(block == low_block)
    right = np.flatnonzero(block == high_block)

    is_candidate = (
        search.collisions(unit_vectors[left], unit_vectors[right])
        >= search.min_collisions
    )
    if low_block == high_block:
        is_candidate = np.triu(is_candidate, 1)
    for earlier_buckets in search.cells(unit_vectors, n_bits).T[:table_idx]:
        is_candidate &= earlier_buckets[left, None] != earlier_buckets[right]

    left_mask = is_candidate.any(1)
    right_mask = is_candidate.any(0)
    left, right = left[left_mask], right[right_mask]
    is_similar = unit_vectors[left] @ unit_vectors[right].T >= search.min_cosine
    left_idx, right_idx = np.nonzero(
        is_candidate[np.ix_(left_mask, right_mask)] & is_similar
    )
    left, right = left[left_idx], right[right_idx]

    n_links = np.bincount(left, n_rows[right], len(nodes)).astype(np.int64)
    n_links += np.bincount(right, n_rows[left], len(nodes)).astype(np.int64)
    roots = nodes[find_local_roots(len(nodes), left, right)]
    return pa.table({"node": nodes, "other": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Return same-dimension vectors as unit-norm rows, prescaled to avoid overflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.sqrt(np.square(matrix).sum(1, keepdims=True))
