"""K-d tree partitioning into shards of roughly equal size that co-locate similar metadata.

Each node is split along its widest dimension at the byte-weighted median, until every leaf holds
one shard. All nodes in a level are split together. Exact medians are found by iteratively refining
histograms, which avoids sorting or collecting the rows.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import groupby
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from panelcast.llm.batches import text_bytes
from panelcast.llm.tables import ROW_KEY, row_key, stored
from panelcast.operators.skew import join_lookup
from panelcast.runtime import create_small_dataframe

DIMENSIONS = ("source", "lang", "n_chars")

# Limits the number of nodes per level, since they are collected to the driver and broadcast.
MAX_SHARDS = 1 << 17

# Duplicate texts stay together up to this fraction of a shard; more would unbalance the shards.
MAX_INSEPARABLE_SHARE = 0.05

# Bit layout of a row's key per dimension: coordinate, text hash, and salt for duplicate texts.
_COORDINATE_BITS = 16
_TEXT_BITS = 24
_PART_BITS = 22
_TIE_BITS = _TEXT_BITS + _PART_BITS

_BINS_PER_PASS = 4_096
_MIN_BINS_PER_NODE = 8
_ROWS_PER_RANGE = 100_000
_MIN_RANGE_BITS = 6


def plan_shards(
    docs: DataFrame,
    n_shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Return a manifest assigning a `shard` and `slot` to each (`doc_id`, `text`, *dimensions) row.

    Specify either `target_bytes` per shard or `n_shards`, which divides the total size evenly. A
    row's `size` is its text length in UTF-8 bytes plus 1, and `text_crc32` lets readers verify the
    text. Slots start at 0 in each shard and follow a deterministic pseudorandom order.

    Numeric and temporal values are min-max scaled over the corpus; other values are hashed. Ties in
    width go to the first dimension, and ties in a coordinate are broken by text hash, so one
    dominant source does not unbalance the shards. Duplicate texts use the metadata of their first
    document and share a shard, unless they exceed 5% of a shard and a median falls among them.

    Null text has zero bytes, and a long text is never split, even if it overflows its shard. Null
    or non-finite metadata sorts first. Null ids pass through, and duplicate rows each get a slot.
    Other columns are ignored. Small inputs may leave shards empty; empty input returns no rows.
    """
    if (n_shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError(
            "name at least one dimension, and either n_shards or target_bytes"
        )
    text = text_bytes(F.col("text"))
    doc_metadata = stored(
        docs.select(
            "doc_id",
            *row_key(),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            F.array(*(_coordinate(docs, name) for name in dimensions)).alias("point"),
        )
    )
    stats = doc_metadata.agg(
        F.count("*").alias("n_rows"), *_size_and_bounds_aggs("point", len(dimensions))
    ).first()
    total_bytes = stats.n_bytes or 1
    n_shards = ceil(total_bytes / target_bytes) if n_shards is None else n_shards
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"there can be 1 to {MAX_SHARDS} shards, not {n_shards}")

    # A node is identified by its first shard; `leaf_counts` maps it to its number of shards.
    points = _with_keys(doc_metadata, stats, total_bytes / n_shards).withColumn(
        "shard", F.lit(0)
    )
    leaf_counts = {0: n_shards}
    while leaf_counts := {shard: n for shard, n in leaf_counts.items() if n > 1}:
        points, leaf_counts = _split_level(stored(points), leaf_counts, len(dimensions))
    assignments = stored(
        points.select("doc_id", "size", "text_crc32", "shard", *ROW_KEY)
    )
    return _with_slots(assignments, stats.n_rows // n_shards)


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write the rows listed in the manifest to a new Parquet table partitioned by `shard`.

    Each file contains `slot` and the full row as the struct `doc`, sorted by slot. Rows with the
    same id and text are treated as duplicates.
    """
    unique_docs = docs.select(*row_key(), F.struct("*").alias("doc")).dropDuplicates(
        ROW_KEY
    )
    (
        manifest.join(unique_docs, ROW_KEY)
        .select("shard", "slot", "doc")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


@dataclass
class _MedianSearch:
    """Search state for a node's split point, `wanted` bytes into the key range [`low`, `high`]."""

    shard: int
    right_shard: int
    axis: int
    low: int
    high: int
    n_bytes: int
    wanted: float

    def narrow(self, bins: Sequence[Row]) -> None:
        for candidate in bins:
            self.low, self.high, self.n_bytes = (
                candidate.low,
                candidate.high,
                candidate.n_bytes,
            )
            if self.wanted <= candidate.n_bytes:
                return
            self.wanted -= candidate.n_bytes

    @property
    def last_left_key(self) -> int:
        """The left child's upper bound. The median key goes to the side with more of its bytes."""
        return self.low if 2 * self.wanted >= self.n_bytes else self.low - 1


def _split_level(
    points: DataFrame, leaf_counts: dict[int, int], n_dimensions: int
) -> tuple[DataFrame, dict[int, int]]:
    """Split each node in `leaf_counts`, shifting the split point proportionally for odd counts."""
    searches, child_leaf_counts = {}, {}
    for node in (
        points.groupBy("shard")
        .agg(*_size_and_bounds_aggs("keys", n_dimensions))
        .collect()
    ):
        if n_leaves := leaf_counts.get(node.shard):
            n_left = n_leaves // 2
            widths = [
                (b >> _TIE_BITS) - (a >> _TIE_BITS)
                for a, b in zip(node.lows, node.highs)
            ]
            axis = widths.index(max(widths))
            searches[node.shard] = _MedianSearch(
                node.shard,
                node.shard + n_left,
                axis,
                node.lows[axis],
                node.highs[axis],
                node.n_bytes,
                wanted=node.n_bytes * n_left / n_leaves,
            )
            child_leaf_counts |= {
                node.shard: n_left,
                node.shard + n_left: n_leaves - n_left,
            }

    while pending := [
        search for search in searches.values() if search.low < search.high
    ]:
        for shard, bins in groupby(
            _compute_histograms(points, pending), lambda row: row.shard
        ):
            searches[shard].narrow(list(bins))

    splits = create_small_dataframe(
        points.sparkSession,
        (
            asdict(search) | {"cut": search.last_left_key}
            for search in searches.values()
        ),
        "shard int, right_shard int, axis int, cut bigint",
    )
    child_shard = F.expr("IF(keys[axis] > cut, right_shard, shard)")
    routed = points.join(F.broadcast(splits), "shard", "left").withColumn(
        "shard", child_shard
    )
    return routed.select(points.columns), child_leaf_counts


def _compute_histograms(
    points: DataFrame, searches: Sequence[_MedianSearch]
) -> list[Row]:
    """Return total bytes and min/max keys per equal-width bin of each search, in key order."""
    n_bins = max(_MIN_BINS_PER_NODE, _BINS_PER_PASS // len(searches))
    search_ranges = create_small_dataframe(
        points.sparkSession,
        map(asdict, searches),
        "shard int, axis int, low bigint, high bigint",
    )
    return sorted(
        points.join(F.broadcast(search_ranges), "shard")
        .withColumn("key", F.expr("keys[axis]"))
        .filter("key BETWEEN low AND high")
        .groupBy("shard", F.expr(f"(key - low) DIV ((high - low) DIV {n_bins} + 1)"))
        .agg(
            F.sum("size").alias("n_bytes"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
        .collect()
    )


def _coordinate(docs: DataFrame, name: str) -> Column:
    value = F.col(name)
    data_type = docs.select(name).schema[0].dataType
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return value.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        return F.when(F.abs(value.cast("double")) < float("inf"), value.cast("double"))
    return F.when(value.isNotNull(), F.xxhash64(value).cast("double"))


def _size_and_bounds_aggs(column: str, n_dimensions: int) -> list[Column]:
    values = [F.col(column)[axis] for axis in range(n_dimensions)]
    return [
        F.sum("size").alias("n_bytes"),
        F.array(*map(F.min, values)).alias("lows"),
        F.array(*map(F.max, values)).alias("highs"),
    ]


def _with_keys(doc_metadata: DataFrame, stats: Row, target_bytes: float) -> DataFrame:
    duplicates = stored(
        doc_metadata.groupBy("text_hash")
        .agg(
            F.count("*").alias("n_copies"),
            F.min(F.struct("row_id", "point"))["point"].alias("first_point"),
            F.ceil(F.sum("size") / (MAX_INSEPARABLE_SHARE * target_bytes)).alias(
                "n_parts"
            ),
        )
        .filter("n_copies > 1")
    )
    salt = F.pmod(F.xxhash64("row_id"), F.coalesce("n_parts", F.lit(1)))
    tiebreaker = F.shiftleft(F.pmod("text_hash", 1 << _TEXT_BITS), _PART_BITS) + salt

    def build_key(axis: int, low: float | None, high: float | None) -> Column:
        if low == high:
            return tiebreaker
        # Halve the operands, because the difference of two finite doubles can overflow.
        fraction = (F.coalesce("first_point", "point")[axis] / 2 - low / 2) / (
            high / 2 - low / 2
        )
        scaled = F.coalesce(
            F.floor(fraction * ((1 << _COORDINATE_BITS) - 2)) + 1, F.lit(0)
        )
        return F.shiftleft(scaled, _TIE_BITS) + tiebreaker

    keys = F.array(
        *map(build_key, range(len(stats.lows)), stats.lows, stats.highs)
    ).alias("keys")
    joined = join_lookup(doc_metadata, duplicates, ["text_hash"], "left")
    return joined.select("doc_id", *ROW_KEY, "size", "text_crc32", keys)


def _with_slots(assignments: DataFrame, rows_per_shard: int) -> DataFrame:
    """Number each shard's rows in hash order, using hash ranges to bound window partition size."""
    n_bits = max(_MIN_RANGE_BITS, (rows_per_shard // _ROWS_PER_RANGE).bit_length())
    sort_hash = F.xxhash64(*ROW_KEY)
    bucketed = assignments.withColumn("range", F.shiftright(sort_hash, 64 - n_bits))
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("range"))
    range_offsets = (
        bucketed.groupBy("shard", "range")
        .count()
        .withColumn("first", running_count - F.col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "range").orderBy(sort_hash, *ROW_KEY)
    )
    slot = (F.col("first") + row_number - 1).alias("slot")
    return bucketed.join(range_offsets, ["shard", "range"]).select(
        "doc_id", "size", "text_crc32", "shard", slot, *ROW_KEY
    )
